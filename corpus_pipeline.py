"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes the documents its predecessor kept, as a table, and the folder
of the other tables. ``run`` stores what a stage returns and hands it to the next.
Whoever calls the stages one by one must do so too: each one first deletes the
tables that the result of the stage before was computed from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.llm import jaccard_join, mixing, packing, quality, substring_dedup
from spendcast.llm.queries import WEIGHTS, source_levels
from spendcast.session import clean_up, made_tables, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Tables behind the result of the stage that ran last.
_steps: list[str] = []


def stage(function: Stage) -> Stage:
    """A stage that makes room before it starts."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        clean_up(spark, _steps)
        before = set(made_tables())
        result = function(spark, docs, tables_dir)
        _steps[:] = [table for table in made_tables() if table not in before]
        return result

    return run_stage


@stage
def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents by the quality rules."""
    return quality.keep_good_texts(docs)


@stage
def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return jaccard_join.keep_one_per_group(docs, n=5, percent=80)


@stage
def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document holds."""
    cut = substring_dedup.cut_repeated_passages(docs, n=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@stage
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws documents by the target weights of domains, languages and sources; some are drawn more than once."""
    return mixing.mix_sources(docs, source_levels(), WEIGHTS, share=0.8, max_epochs=4, seed=1).select(*docs.columns)


@stage
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("similar documents", drop_similar_texts),
    ("shared passages", cut_shared_passages),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``tables_dir``; returns what the last one makes."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, apply in STAGES[:-1]:
        docs = materialize(apply(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
