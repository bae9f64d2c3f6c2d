"""Rules on column names: coordinates, roles, the NDVI pick and the feature read plan.

Each rule exists twice: as plain Python over a schema's names (used to build a
``select`` list on the driver) and as Column expressions over an ``array<string>``
of header names (used on sheet catalogues, where every sheet has its own header).
Tests check that both forms agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a coordinate column, matched on the lower-cased name.
COORDINATE_KEYWORDS = ["lat", "lon", "longitude", "latitude", "x", "y"]

# Terrain features the flood model needs, in output order (matched with exact case).
REQUIRED_FEATURES = [
    "lulc", "Density_River", "Density_Road", "Distan2river_met", "Distan2road_met",
    "aspect", "curvature", "dem", "flowDir", "slope", "twi",
]

NDVI_OUTPUT = "NDVI"
NDVI_YEAR = "2024"

ROLES = ["coordinate", "flood", "ndvi", "other"]


# ---------------------------------------------------------------- Python form

def is_coordinate_name(name: str) -> bool:
    lowered = name.lower()
    return any(k in lowered for k in COORDINATE_KEYWORDS)


def column_role(name: str) -> str:
    lowered = name.lower()
    if is_coordinate_name(name):
        return "coordinate"
    if "flood" in lowered:
        return "flood"
    if "ndvi" in lowered:
        return "ndvi"
    return "other"


def pick_ndvi_position(names: list[str]) -> int | None:
    """Position of the first name with ``ndvi`` (any case) and ``2024``; else of the last with ``ndvi``."""
    family = [i for i, name in enumerate(names) if "ndvi" in name.lower()]
    return next((i for i in family if NDVI_YEAR in names[i]), family[-1] if family else None)


def pick_ndvi_column(names: list[str]) -> str | None:
    """The name at :func:`pick_ndvi_position`."""
    position = pick_ndvi_position(names)
    return None if position is None else names[position]


def feature_read_plan(names: list[str]) -> list[tuple[str, str, int]]:
    """Output columns of feature extraction as ``(out_name, source_name, source_position)``.

    Coordinates in header order, then the required features present with exact
    case, then the NDVI pick renamed to ``NDVI``.  Each name is placed once, at its
    first position, and the picked source appears only as ``NDVI``.
    """
    first_pos: dict[str, int] = {}
    for i, n in enumerate(names):
        first_pos.setdefault(n, i)
    pick = pick_ndvi_column(names)
    placed: list[tuple[str, str, int]] = []
    seen: set[str] = set()
    for n in names:
        if is_coordinate_name(n) and n != pick and n not in seen:
            placed.append((n, n, first_pos[n]))
            seen.add(n)
    for n in REQUIRED_FEATURES:
        if n in first_pos and n not in seen:
            placed.append((n, n, first_pos[n]))
            seen.add(n)
    if pick is not None:
        placed.append((NDVI_OUTPUT, pick, pick_ndvi_position(names)))
    return placed


# ---------------------------------------------------------------- Column form

def coordinate_flag(name: Column) -> Column:
    lowered = F.lower(name)
    flag = F.lit(False)
    for k in COORDINATE_KEYWORDS:
        flag = flag | lowered.contains(k)
    return flag


def role_expr(name: Column) -> Column:
    lowered = F.lower(name)
    return (
        F.when(coordinate_flag(name), "coordinate")
        .when(lowered.contains("flood"), "flood")
        .when(lowered.contains("ndvi"), "ndvi")
        .otherwise("other")
    )


def ndvi_position_expr(names: Column) -> Column:
    """0-based position of the NDVI pick in a header array, or null."""
    family = F.filter(F.transform(names, lambda n, i: F.struct(n.alias("n"), i.alias("i"))),
                      lambda s: F.lower(s["n"]).contains("ndvi"))
    preferred = F.filter(family, lambda s: s["n"].contains(NDVI_YEAR))
    return F.coalesce(F.get(preferred, F.lit(0)), F.try_element_at(family, F.lit(-1)))["i"].cast("bigint")


def ndvi_pick_expr(names: Column) -> Column:
    """The NDVI pick of a header array, or null."""
    return F.get(names, ndvi_position_expr(names).cast("int"))


def _first_position(names: Column, name: Column) -> Column:
    """0-based first position of ``name`` in ``names``; -1 when absent."""
    return F.array_position(names, name) - 1


def feature_plan_expr(names: Column) -> Column:
    """Column form of :func:`feature_read_plan`:
    ``array<struct<out_name, source_name, source_position>>``."""
    pick = ndvi_pick_expr(names)
    indexed = F.transform(names, lambda n, i: F.struct(n.alias("n"), i.alias("i")))
    coords = F.transform(
        F.filter(
            indexed,
            lambda s: coordinate_flag(s["n"])
            & (pick.isNull() | (s["n"] != pick))
            & (_first_position(names, s["n"]) == s["i"]),
        ),
        lambda s: F.struct(s["n"].alias("out_name"), s["n"].alias("source_name"),
                           s["i"].cast("bigint").alias("source_position")),
    )
    required = F.array(*[F.lit(r) for r in REQUIRED_FEATURES])
    req = F.transform(
        F.filter(required, lambda r: F.array_contains(names, r) & ~coordinate_flag(r)),
        lambda r: F.struct(r.alias("out_name"), r.alias("source_name"),
                           _first_position(names, r).cast("bigint").alias("source_position")),
    )
    ndvi = F.when(
        pick.isNotNull(),
        F.array(F.struct(F.lit(NDVI_OUTPUT).alias("out_name"), pick.alias("source_name"),
                         ndvi_position_expr(names).alias("source_position"))),
    ).otherwise(F.array().cast("array<struct<out_name:string,source_name:string,source_position:bigint>>"))
    return F.concat(coords, req, ndvi)
