"""Text files in many splits against one-task readers; all rows are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from floodframe.sources.text_files import numbered_lines, read_csv_splits


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_csv(seed: int, records: int, ending: str = "\n") -> str:
    rng = random.Random(seed)
    def note():
        parts = rng.choices(["a", "ü", '""', ",", "\n", "\n\n", " ", "long " * rng.randrange(1, 9), ending], k=rng.randrange(6))
        return '"' + "".join(parts) + '"' if parts else rng.choice(["", '""', "plain"])
    rows = [f'{i},{note()},{i / 8},{note()}' for i in range(records)]
    return ending.join(["id,note,`x.y`,other", *rows]) + rng.choice(["", ending])


def values_of(rows) -> Counter:
    """Rows and how often each occurs; the one-task reader turns line ends inside values into line feeds."""
    return Counter(tuple(value and value.replace("\r\n", "\n") for value in row) for row in rows.collect())


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_equal_those_of_one_task(spark, small_splits, tmp_path, ending):
    for part in range(2):
        (tmp_path / f"part-{part}.csv").write_text(made_up_csv(part, 60, ending), newline="")
    found = read_csv_splits(spark, str(tmp_path))
    whole = spark.read.options(header=True, multiLine=True, quote='"', escape='"').csv(str(tmp_path))
    assert found.columns == whole.columns
    assert values_of(found) == values_of(whole)
    some = read_csv_splits(spark, str(tmp_path), lambda names: ["other", "id"])
    assert values_of(some) == values_of(whole.select("other", "id"))


def test_a_file_without_line_breaks_in_values_is_one_scan_of_many_tasks(spark, small_splits, tmp_path):
    path = tmp_path / "plain.csv"
    path.write_text("id,name\n" + "".join(f'{i},"n, {i}"\n' for i in range(500)))
    found = read_csv_splits(spark, str(path))
    assert found.rdd.getNumPartitions() >= path.stat().st_size // 400
    assert sorted((int(row.id), row.name) for row in found.collect()) == [(i, f"n, {i}") for i in range(500)]


def test_filters_on_fields_parse_each_record_once(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b,c\n1,2,3\n4,,6\n")
    found = read_csv_splits(spark, str(tmp_path / "plain.csv")).filter("a is not null and b is not null and c > 2")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1
    assert [tuple(row) for row in found.collect()] == [("1", "2", "3")]


def test_a_record_may_fill_whole_splits(spark, small_splits, tmp_path):
    text = "\n".join(f"line {i}" for i in range(200))
    (tmp_path / "long.csv").write_text(f'id,"the\nnote"\n1,"{text}"\n\n2,b\n')
    found = read_csv_splits(spark, str(tmp_path / "long.csv"))
    assert found.columns == ["id", "the\nnote"]
    assert sorted(map(tuple, found.collect())) == [("1", text), ("2", "b")]


def test_headers_alone_and_missing_files(spark, tmp_path):
    (tmp_path / "head.csv").write_text("a,b\n")
    found = read_csv_splits(spark, str(tmp_path / "head.csv"))
    assert found.columns == ["a", "b"] and found.collect() == []
    (tmp_path / "none.csv").write_text("")
    assert read_csv_splits(spark, str(tmp_path / "none.csv")).collect() == []
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_splits(spark, str(tmp_path / "gone.csv"))


def test_line_numbers_over_splits_and_files(spark, small_splits, tmp_path):
    texts = {f"log {i}.txt": [("x" * (k % 13)) + str(k) if k % 7 else "" for k in range(50 + 300 * i)] for i in range(3)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = numbered_lines(spark, [str(tmp_path / name) for name in texts]).collect()
    assert len({row.file for row in found}) == 3
    for i, lines in enumerate(texts.values()):
        own = sorted((row.line_no, row.line) for row in found if f"log%20{i}.txt" in row.file)
        assert own == list(enumerate(lines))
