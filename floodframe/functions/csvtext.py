"""Splitting and typing the text of CSV lines with built-in Column functions.

Raw sheets and optimiser logs are stored one line per row, so parsing a record is
a per-row expression: a regular expression finds the fields (commas inside double
quotes do not split), the enclosing quotes are removed and a doubled quote becomes
one quote.  Everything stays in whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: unquoted runs and quoted ones (doubled quotes
# allowed inside) in any order; a quote without a partner is ordinary text.  The line
# gets a comma in front, so every match is non-empty and an empty first field cannot
# hide the ones after it.  Possessive quantifiers keep the regex engine from recursing
# on very long fields.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'

# Text that pandas reads as a missing value: the empty field and these tokens.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Optionally signed digit strings (bigint candidates).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal numbers with an optional exponent, or ``inf`` and ``-inf``.
DECIMAL_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$|^-?inf$"
# Spellings read as booleans.
TRUE_TOKENS = ["True", "TRUE", "true"]
FALSE_TOKENS = ["False", "FALSE", "false"]


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn each doubled quote into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(body, '""', '"')).otherwise(field)


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line as written, quotes included (array<string>)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line with quotes removed (array<string>)."""
    return F.transform(raw_fields(line), unquote)


def is_missing(value: Column) -> Column:
    """True for a null field or one of the missing-value tokens (no trimming)."""
    return value.isNull() | value.isin(MISSING_TOKENS)


def null_if_missing(value: Column) -> Column:
    return F.when(~is_missing(value), value)


def is_integer_text(value: Column) -> Column:
    """Digit strings that fit a signed 64-bit integer."""
    return value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()


def is_decimal_text(value: Column) -> Column:
    return value.rlike(DECIMAL_PATTERN)


def is_boolean_text(value: Column) -> Column:
    return value.isin(TRUE_TOKENS + FALSE_TOKENS)


def parse_double(value: Column) -> Column:
    """A decimal or infinite number as double; null for anything else."""
    return (
        F.when(~is_decimal_text(value), F.lit(None).cast("double"))
        .when(value == "inf", F.lit(float("inf")))
        .when(value == "-inf", F.lit(float("-inf")))
        .otherwise(value.try_cast("double"))
    )


def parse_boolean_number(value: Column) -> Column:
    """True/False text as 1.0/0.0."""
    return F.when(value.isin(TRUE_TOKENS), F.lit(1.0)).when(value.isin(FALSE_TOKENS), F.lit(0.0))
