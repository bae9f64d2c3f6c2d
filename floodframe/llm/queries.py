"""The corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id, text), ``pages``
(page_id, url, ...) and ``embeddings`` (vec_id, embedding).  Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodframe.llm import (decontamination, language_id, line_dedup, near_duplicates, packing, secret_scan,
                            substring_dedup, token_alignment, token_counts, token_files, url_rules, vector_search,
                            whitening)
from floodframe.session import materialized, new_output_dir, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE, PIECE_TOKENIZER_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _tokenizer_file(path: str | None, name: str = TOKENIZER_FILE) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the three-line passages that came before it in the corpus."""
    return line_dedup.drop_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = language_id.fold() == 0
    rows = documents(spark, tables_dir)
    profiles = language_id.learn_profiles(rows.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.predict_languages(rows.select("doc_id", "text"), profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def token_file_digests(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Write all documents as Simple-8b token files and report what the files hold."""
    output = output or new_output_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), output, _tokenizer_file(tokenizer_path), end_id=2)
    return token_files.token_digests(spark, output)


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, by kind and place; a kept ``ledger`` skips known texts."""
    book = secret_scan.SecretLedger(spark, ledger or new_output_dir(spark, "secret-ledger"))
    found = book.findings(documents(spark, tables_dir).select("doc_id", "text"))
    kinds = (secret_scan.ASSIGNMENT.kind, secret_scan.ACCESS_KEY.kind, secret_scan.HEX_KEY.kind)
    base = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    counts = [F.size(F.array_compact(F.transform("spans", _is_kind(kind)))).cast("long").alias(f"n_{kind}")
              for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_scan.joined_spans(base), 256).alias("base_sha256"),
                        secret_scan.joined_spans(F.col("spans")).alias("spans"))


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span["kind"] == kind, F.lit(1))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and its number of links."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir)).select(
        "doc_id", "class_id", "n_links", "stays")


def judged_urls(spark: SparkSession, tables_dir: str,
                rules: tuple[tuple[str, str], ...] = URL_RULES) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens."""
    pieces = packing.token_pieces(documents(spark, tables_dir), _tokenizer_file(tokenizer_path), end_id=1)
    return packing.pack(pieces)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and of which items."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.benchmark_hits(documents(spark, tables_dir), items)
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"), "items").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        decontamination.joined_digest(F.col("items")).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select(
        "vec_id", F.col("embedding").alias("vector"))
    return vector_search.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def removed_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    cut = substring_dedup.cut_repeated_strings(documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                      (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place along the eight leading components of all embeddings.

    Entries are first turned into whole numbers, so that sums over all rows are exact.  Rows
    with null, non-finite or huge entries take no part, nor do vectors of another length than most.
    """
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).where(whitening.usable(F.col("embedding")))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    usual = lengths.where("length > 0").first()
    rows = materialized(vectors.where(F.size("embedding") == (usual.length if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda x: (F.floor(1024 * x.cast("double")) + 100000).cast("double"))
        .alias("vector")), "whole-embeddings")
    model = whitening.fit_whitening(rows) if usual else None
    if model is None:
        model = whitening.Whitening(1, np.zeros(1), np.zeros((0, 1)), np.zeros(0), 0.0)
        rows = rows.limit(0)
    explained = F.array(*(F.lit(float(one / model.total)) for one in model.variances)).cast("array<double>")
    return whitening.whiten(rows, model, "vec_id").select(
        "vec_id", F.lit(model.count).cast("long").alias("n"),
        whitening.squared_deviation(F.col("vector"), model).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(whitening.identity_error(rows, model)).alias("identity_error"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """How many tokens each document has, and whether that is more than ``limit``."""
    path = _tokenizer_file(tokenizer_path, BYTE_TOKENIZER_FILE)
    return token_counts.count_tokens(documents(spark, tables_dir), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def aligned_tokens(spark: SparkSession, tables_dir: str, first_path: str | None = None,
                   second_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in each document."""
    return token_alignment.align_tokens(
        documents(spark, tables_dir), _tokenizer_file(first_path, BYTE_TOKENIZER_FILE),
        _tokenizer_file(second_path, PIECE_TOKENIZER_FILE))
