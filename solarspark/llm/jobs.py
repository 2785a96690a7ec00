"""One job per operator over a folder of Parquet tables, each a function of (spark, folder).

Jobs that use a tokenizer read its file from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarspark.llm import (chat_format, credentials, decontaminate, html_text, line_dedup, nearest, ngram_join, packing, quality,
                            sharding, token_alignment, token_store, vector_clusters)
from solarspark.llm.shared import new_path, stored
from solarspark.sources.tables import load

#: Documents scored below this are poor.
ACCEPTED = 0.3
SHARD_BYTES = 8 << 20


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by id, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of an evaluation item, with the item and the edits."""
    return decontaminate.leaked_items(load(spark, tables, "documents"), load(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, from a model of the labelled ones that aren't held out."""
    docs = load(spark, tables, "documents")
    model = quality.train(docs, load(spark, tables, "labels").where(~held_out()))
    return quality.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def ngram_jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are 90% alike."""
    return ngram_join.near_duplicates(load(spark, tables, "documents"), k=3, at_least=90)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(load(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document; a source is an owner, and its texts of one language a repository."""
    docs = load(spark, tables, "documents")
    return credentials.find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Store the token ids of all documents and return what reading the files gives."""
    path = new_path(spark, "tokens")
    token_store.write_store(load(spark, tables, "documents"), path, vocabulary("byte_bpe_50k.json"), n_terminals=50257)
    return token_store.read_digests(spark, path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, for shards of at most 8 MiB of text."""
    return sharding.assign_shards(load(spark, tables, "documents"), SHARD_BYTES)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    return packing.pack(load(spark, tables, "documents"), vocabulary("word_bpe_49k.json"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_removed", "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(load(spark, tables, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are."""
    aligned = token_alignment.align(load(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    # Row numbers are stored with the rows, so that both readers below see the same ones.
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), *counts, digest, "pairs", "times"), "aligned")
    scores = token_alignment.link_scores(rows, "row")
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.drop("pairs", "times").join(scores, "row", "left").select(*counts, *zero, "groups_sha256")


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every vector, for 16 centroids and 3 rounds."""
    found = vector_clusters.cluster(load(spark, tables, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and sums up what was read."""
    read = chat_format.read_conversations(chat_format.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.col("n_chars").alias("formatted_chars"))
