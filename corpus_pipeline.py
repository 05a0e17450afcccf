"""Prepare documents for training: from raw texts to token ids.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet below the
cluster's shared folder and reads it again, so a lost executor costs one stage's
tasks at most. A run leaves only its result.

In every stage rows may share an id or have none, and an empty table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decadal.config import shared_dir, working_folder, working_folders_deleted
from decadal.llm.byte_bpe import add_checked_token_ids
from decadal.llm.corpus_jobs import tokenizer_ranks
from decadal.llm.decontamination import mark_benchmark_passages
from decadal.llm.language_id import UNDETERMINED, add_language, learn_profiles
from decadal.llm.line_dedup import drop_repeated_lines
from decadal.llm.near_duplicates import near_duplicate_groups
from decadal.operators.joins import bounded_broadcast
from decadal.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter, empty ones included, and fill in missing languages."""
    found = add_language(docs, learn_profiles(docs))
    # without any known language to learn from, texts with letters are undetermined too
    found = found.where((F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def unique_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that many documents repeat from all but one of them; a document may become empty."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id, and repeated rows once.

    Empty texts are no duplicates of each other, and rows without an id all stay.
    """
    surplus = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    # only rows whose id stands there twice need to be compared; all others stay where they are
    twice = bounded_broadcast(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return kept.join(twice, "doc_id", "left_anti").select(docs.columns).union(kept.join(twice, "doc_id", "left_semi").select(docs.columns).distinct())


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; empty texts hold none."""
    marked = mark_benchmark_passages(docs, read_table(spark, base_dir, "benchmark"))
    return marked.where("n_hit = 0").select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text again; an empty text has none."""
    return add_checked_token_ids(docs, tokenizer_ranks())


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", clean_of_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return what the last one made."""
    docs = read_table(spark, base_dir, "documents")
    result = f"{shared_dir(spark)}/decadal/corpus/{uuid.uuid4().hex}"
    with working_folders_deleted(spark):
        for name, stage in STAGES[:-1]:
            docs = _stored(spark, name, stage, docs, base_dir)
        name, stage = STAGES[-1]
        stage(spark, docs, base_dir).write.parquet(f"{result}/{name}")
    return spark.read.parquet(f"{result}/{name}")


def _stored(spark: SparkSession, name: str, stage: Callable, docs: DataFrame, base_dir: str) -> DataFrame:
    """A stage's result, read from where it is stored; the tables it worked with are deleted."""
    path = working_folder(spark, name)
    with working_folders_deleted(spark):
        stage(spark, docs, base_dir).write.parquet(path)
    return spark.read.parquet(path)
