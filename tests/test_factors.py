"""Factor jobs against plain Python over the small tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from floodframe.plans import factors, points


def _columns(spark, tables):
    rows = points.points(spark, tables).toPandas()
    names = [*factors.REQUIRED_FEATURES, "NDVI_2024", "flood_2022"]
    return {("NDVI" if name == "NDVI_2024" else name): [
        None if value is None or value != value else float(value) for value in rows[name].astype(object)]
        for name in names}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_frequency_ratios(spark, request, which):
    tables = request.getfixturevalue(which)
    columns = _columns(spark, tables)
    label, expected = columns.pop("flood_2022"), {}
    for name, values in columns.items():
        kept = sorted((v, y == 1) for v, y in zip(values, label) if v is not None and y is not None)
        smaller, groups = 0, {}
        for i, (v, wet) in enumerate(kept):
            if i and v != kept[i - 1][0]:
                smaller = i
            group = int(v) if name in factors.CODED_FACTORS else 10 * smaller // len(kept)
            groups.setdefault(group, []).append((v, wet))
        flooded = sum(wet for _, wet in kept)
        for group, own in groups.items():
            wet = sum(w for _, w in own)
            ratio = (wet / flooded) / (len(own) / len(kept)) if flooded else None
            expected[name, group] = (own[0][0], own[-1][0], len(own), wet, ratio)
    found = {tuple(row)[:2]: tuple(row)[2:] for row in factors.flood_frequency_ratio(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_correlations(spark, request, which):
    tables = request.getfixturevalue(which)
    columns = _columns(spark, tables)
    found = factors.feature_correlations(spark, tables).collect()
    assert len(found) == 78
    for row in found:
        both = [(a, b) for a, b in zip(columns[row["left_feature"]], columns[row["right_feature"]])
                if a is not None and b is not None]
        assert row["n_rows"] == len(both)
        want = None
        if len(both) > 1 and all(map(math.isfinite, [v for pair in both for v in pair])):
            left, right = zip(*both)
            a, b = math.fsum(left) / len(both), math.fsum(right) / len(both)
            spread = math.sqrt(math.fsum((x - a) ** 2 for x in left) * math.fsum((y - b) ** 2 for y in right))
            if len(set(left)) > 1 and len(set(right)) > 1:
                want = math.fsum((x - a) * (y - b) for x, y in both) / spread
        assert row["correlation"] == (None if want is None else pytest.approx(want, abs=1e-9)), row


def test_correlations_hold_far_from_zero_and_over_many_batches(spark, small_dir, tmp_path):
    """Made-up heights of a billion that differ by a few units, in batches around different means."""
    rng = np.random.default_rng(5)
    table = points.points(spark, small_dir).limit(600).toArrow()
    step = np.repeat(np.arange(6), 100)[: table.num_rows] * 10.0
    dem = 1e9 + step + rng.integers(0, 8, table.num_rows)
    slope = 1e9 - step + rng.integers(0, 8, table.num_rows)
    for name, values in (("dem", dem), ("slope", slope)):
        table = table.set_column(table.column_names.index(name), name, pa.array(values))
    spark.createDataFrame(table).write.parquet(str(tmp_path / "feature_points.parquet"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = factors.feature_correlations(spark, str(tmp_path)).filter(
            "left_feature = 'dem' and right_feature = 'slope'").first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found["correlation"] == pytest.approx(np.corrcoef(dem - 1e9, slope - 1e9)[0, 1], abs=1e-9)


def test_correlations_need_no_aggregate_per_pair(spark, small_dir):
    """Hundreds of aggregates in one step are too much code to compile, and run slowly on every row."""
    plan = factors.feature_correlations(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("corr(") + plan.count("min(") + plan.count("count(") < 20
