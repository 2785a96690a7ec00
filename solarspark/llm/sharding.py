"""Dealing documents to shards of limited size by extendible hashing.

A directory is indexed by the leading bits of each document's hash. A bucket that is too large
splits on the next bit, and only such a bucket does, so shards follow the sizes of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarspark.llm.shared import stored

BITS = 62
#: Bits that one pass looks ahead of the mean need; buckets that still don't fit take another pass.
AHEAD = 5


def _leaves(keys: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """Buckets (depth, prefix, bytes) that fit the limit while the one they split from doesn't.

    ``keys`` lie in buckets that are too large at depth ``known``; the first pass starts at 0.
    """
    lowest = known + 1 if known else 0
    cells = keys.groupBy(F.shiftright("hash", BITS - bits).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    buckets = (cells.select(F.explode(F.sequence(F.lit(lowest), F.lit(bits))).alias("depth"), "cell", "bytes", "n")
               .select("depth", F.expr(f"shiftright(cell, {bits} - depth)").alias("prefix"), "bytes", "n")
               .groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")))
    fits = (F.col("bytes") <= limit) | (F.col("n") == 1)
    split = buckets.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.lit(True).alias("split"))
    return (buckets.where(fits).withColumn("parent", F.shiftright("prefix", 1)).join(split, ["depth", "parent"], "left")
            .where((F.col("depth") == lowest) | F.col("split")).select("depth", "prefix", "bytes"))


def assign_shards(docs: DataFrame, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every document, so that the texts of a shard hold at most ``limit`` bytes.

    Returns doc_id, n_bytes (of UTF-8; 0 for null), shard, shard_bytes, one row per input row.
    ``shard`` is the bucket's hash prefix in binary. A text over the limit has a shard to itself.
    Rows equal in id and text share every bit: where they exceed the limit together, they fill
    numbered pages of their own.
    """
    sizes = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                               F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS).alias("hash")), "sizes")
    keys = stored(sizes.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")), "keys")
    alike = (F.col("n") > 1) & (F.col("bytes") > limit)
    shards = _pages(sizes, keys.where(alike).select("hash"), limit)
    left = keys.where(~alike).select("hash", "bytes")
    total = left.agg(F.sum("bytes")).first()[0] or 0
    known, bits = 0, min(BITS, math.ceil(math.log2(max(1, total / limit))) + AHEAD)
    while True:
        # The directory has an entry for every prefix of ``bits`` bits that points to its bucket.
        entries = F.expr(f"sequence(shiftleft(prefix, {bits} - depth), shiftleft(prefix + 1, {bits} - depth) - 1)")
        directory = stored(_leaves(left, known, bits, limit).select(
            F.explode(entries).alias("cell"), F.expr("right(lpad(bin(prefix), depth, '0'), depth)").alias("shard"), F.col("bytes").alias("shard_bytes")), "directory")
        placed = left.withColumn("cell", F.shiftright("hash", BITS - bits)).join(directory, "cell", "left")
        found = sizes.withColumn("cell", F.shiftright("hash", BITS - bits)).join(directory, "cell")
        found = found.join(keys.where(alike).select("hash"), "hash", "left_anti")
        shards = shards.union(found.select("doc_id", "n_bytes", "shard", "shard_bytes"))
        if bits == BITS:
            return shards
        left = stored(placed.where("shard IS NULL").select("hash", "bytes"), "left")
        if left.isEmpty():
            return shards
        known, bits = bits, min(BITS, bits + AHEAD)


def _pages(sizes: DataFrame, hashes: DataFrame, limit: int) -> DataFrame:
    """Deal rows that no bit tells apart to pages, numbering them part by part of the stored table."""
    rows = sizes.withColumn("part", F.spark_partition_id()).join(hashes, "hash")
    inner = Window.partitionBy("hash", "part").orderBy("doc_id")
    before = rows.groupBy("hash", "part").count()
    before = before.select("hash", "part", (F.sum("count").over(Window.partitionBy("hash").orderBy("part")) - F.col("count")).alias("before"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.col("n_bytes")))
    rows = rows.withColumn("nth", F.row_number().over(inner) - 1).join(before, ["hash", "part"]).withColumn("page", F.floor((F.col("nth") + F.col("before")) / each))
    shard = F.concat(F.lpad(F.bin("hash"), BITS, "0"), F.lit("-"), F.col("page").cast("string"))
    pages = rows.withColumn("shard", shard)
    full = pages.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return pages.join(full, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
