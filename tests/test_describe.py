"""Statistics: hand-worked values, and both quartile methods agree."""

from __future__ import annotations

import pytest

from floodframe.operators import describe as D


def _long(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, value double")


def test_one_two_three_ten(spark):
    out = D.describe_long(_long(spark, {"a": [1, 2, 3, 10]}), ["g"]).first()
    assert (out["count"], out["mean"], round(out["std"], 6), out["min"], out["q25"], out["q50"],
            out["q75"], out["max"]) == (4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0)


def test_quartiles_equal_those_of_sorted_values(spark, monkeypatch):
    # Made-up values with ties, a single value, gaps, infinities and very different sizes.
    groups = {
        "ties": [1, 1, 1, 2, 2, 3, 3, 3, 3, 9] * 37,
        "one": [5],
        "gaps": [None, float("nan"), 4, 8, 15, 16, 23, 42],
        "spread": [((i * 7919) % 1000) / 7 for i in range(5000)],
        "sizes": [(-1) ** i * 10.0 ** (i % 300) for i in range(900)],
        "infinite": [float("inf")] * 200 + [0.5] * 10 + [-1e308, 1e308, 5e-324, 0.0],
        "close": [1.0, 1.0 + 2 ** -52, 1.0 + 2 ** -51] * 5,
    }
    for buckets in (D.BUCKETS, 16):
        monkeypatch.setattr(D, "BUCKETS", buckets)
        own = groups if buckets > 16 else {k: groups[k] for k in ("ties", "one", "spread", "close")}
        found = {r["g"]: r for r in D.describe_long(_long(spark, own), ["g"]).collect()}
        assert set(found) == set(own)
        for name, values in own.items():
            kept = sorted(float(v) for v in values if v is not None and v == v)
            for q, column in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                place = q * (len(kept) - 1)
                low, high = kept[int(place)], kept[-int(-place // 1)]
                want = low if low == high else low + (high - low) * (place - int(place))
                assert found[name][column] == want, (name, column)
            assert found[name]["count"] == len(kept)


def test_means_of_large_ids_keep_all_digits(spark):
    out = D.describe_long(_long(spark, {"ids": [123456789012, 123456789013], "same": [0.1] * 3}), ["g"]).collect()
    for row in out:
        assert row["min"] <= row["mean"] <= row["max"]
    assert {row["mean"] for row in out} == {123456789012.5, 0.1}


def test_text_summary_ties_break_on_smallest_value(spark):
    # Made-up text: 'b' and 'a' are tied, ' a' (leading space) is a different value.
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (" a",), (None,)], "t string")
    out = D.describe_text(df, ["t"]).first()
    assert (out["count"], out["n_unique"], out["top"], out["freq"]) == (5, 3, "a", 2)


def test_approximate_quartiles_are_values_within_one_percent_of_rank(spark, small_dir):
    import bisect

    from floodframe.plans import points as P

    df = P.points(spark, small_dir)
    approx = {r["column_name"]: r for r in P.describe_numeric_approx(spark, small_dir).collect()}
    for name in ("lat", "dem", "Distan2river_met", "survey_year"):
        values = sorted(v for (v,) in df.select(name).collect()
                        if v is not None and v == v)
        n = len(values)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            got = approx[name][col]
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got) - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, q, got)


def test_column_ranks_equal_sorted_values(spark):
    """Made-up columns with ties, gaps, infinities and values of very different size."""
    import random

    from pyspark.sql import functions as F

    from floodframe.operators import order_statistics as O

    rng = random.Random(2)
    rows = [(rng.gauss(0, 1), float(rng.randrange(3)), rng.choice([None, rng.random(), float("inf"), float("-inf")]),
             float(i) if i < 3 else None, None, rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300)) for i in range(3000)]
    names = ["even", "ties", "gaps", "few", "none", "sizes"]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in names)).repartition(4)
    found = O.values_at_column_ranks(df, {name: F.col(name) for name in names},
                                        lambda n: [0, n // 7, n // 2, n - 1] if n else [])
    for i, name in enumerate(names):
        kept = sorted(row[i] for row in rows if row[i] is not None)
        assert found[name] == ([kept[0], kept[len(kept) // 7], kept[len(kept) // 2], kept[-1]] if kept else [])
