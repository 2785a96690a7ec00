"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a table, which is stored before the next
stage reads it. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarspark.llm import decontaminate, jobs, line_dedup, ngram_join, packing, quality
from solarspark.llm.shared import stored
from solarspark.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model accepts; those without an id stay."""
    model = quality.train(docs, load(spark, tables, "labels").where(~jobs.held_out()))
    poor = quality.score(docs, model).where(F.col("score") < jobs.ACCEPTED).select("doc_id").distinct()
    return docs.join(stored(poor, "poor"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; one that only repeats others goes."""
    removed = "_".join(["n_removed", *docs.columns])  # differs from every column
    left = line_dedup.drop_repeated_lines(docs, removed=removed)
    return left.where((F.col(removed) == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    copies = ngram_join.near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of an evaluation item."""
    leaks = decontaminate.leaked_items(docs, load(spark, tables, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = load(spark, tables, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "stage")
    return docs
