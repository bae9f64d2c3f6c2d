"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the stage before it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodframe.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from floodframe.llm.common import fresh_name, place
from floodframe.llm.queries import TOKENIZER_FILE
from floodframe.session import materialized, table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language_id.keep_known_languages(docs, language_id.learn_profiles(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that came earlier in the corpus; drop documents left empty."""
    removed = fresh_name(docs, "removed")
    cut = line_dedup.drop_repeated_lines(docs).where(F.col(removed).isNull() | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(removed).isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    name = fresh_name(docs, "place")
    staying = near_duplicates.near_duplicates(docs).where("stays").select(
        place(key=F.col("key")).alias(name)).distinct()
    return docs.withColumn(name, place()).join(staying, name).dropDuplicates([name]).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover beyond the limit."""
    name = fresh_name(docs, "place")
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.benchmark_hits(docs, items).withColumn("n_hit", decontamination.n_hit())
    dropped = materialized(found.where(decontamination.contaminated()).select(
        place(key=F.col("key")).alias(name)), "contaminated")
    return docs.withColumn(name, place()).join(dropped, name, "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, placed in sequences of 4,096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack(packing.token_pieces(docs, path, end_id=1, with_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
