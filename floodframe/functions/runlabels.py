"""Labels of optimiser log files, read from their names.

The base name (after the last ``/`` or ``\\``) is lower-cased; prefix ``pso_`` means
PSO and ``puma_`` PUMA; ``_rf_``, else ``_svm_``, else ``_xgb_`` give the model.  If
either label is missing, both are null.  Plain substring tests: ``_`` is literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ["r2", "mae", "rmse", "fitness"]
ALGORITHMS = ["PSO", "PUMA"]
MODELS = ["RF", "SVM", "XGBoost"]

# Name prefix -> algorithm, in test order.
ALGORITHM_PREFIXES = [("pso_", "PSO"), ("puma_", "PUMA")]
# Name part -> model, in priority order.
MODEL_PARTS = [("_rf_", "RF"), ("_svm_", "SVM"), ("_xgb_", "XGBoost")]


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def _algorithm(lowered: Column) -> Column:
    out = None
    for prefix, label in ALGORITHM_PREFIXES:
        cond = lowered.startswith(prefix)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def _model(lowered: Column) -> Column:
    out = None
    for part, label in MODEL_PARTS:
        cond = F.instr(lowered, part) > 0
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def labels(path: Column) -> Column:
    """``struct(file_name, algorithm, model)``; both labels null unless both are found."""
    name = base_name(path)
    lowered = F.lower(name)
    alg, model = _algorithm(lowered), _model(lowered)
    ok = alg.isNotNull() & model.isNotNull()
    return F.struct(name.alias("file_name"), F.when(ok, alg).alias("algorithm"),
                    F.when(ok, model).alias("model"))


def declared_index(col: Column, declared: list[str]) -> Column:
    """0-based position of a label in its declared order."""
    return (F.array_position(F.array(*[F.lit(x) for x in declared]), col) - 1).cast("bigint")
