"""Credentials left in texts, and how widely each is owned.

A string that many owners hold is an example copied from a manual; one that only a single owner
has is likely a live credential. Every candidate is therefore counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarspark.llm.shared import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Long strings that no label marks; kept only if they hold all of ``MIXED`` and one owner has them.
LOOSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MIXED = [re.compile(x) for x in ("[0-9]", "[A-Z]", "[a-z]")]
KINDS = ("assign", "access", "hex", "owned")


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of all candidates in order; kinds index ``KINDS``."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for a, _, b, _ in found]
    found += [(m.start(), 3, m.end(), m[0]) for m in LOOSE.finditer(text)
              if all(x.search(m[0]) for x in MIXED) and not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            found = candidates(text or "")
            spans = [f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in found]
            base = ",".join(s for s, f in zip(spans, found) if f[1] < 3)
            rows.append((*(sum(f[1] == k for f in found) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(), spans,
                         [f[1] for f in found], [hashlib.sha256(f[3].encode()).hexdigest() for f in found]))
        columns = list(zip(*rows)) or [()] * 7
        types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.string())]
        yield pa.record_batch([batch.column(0), *map(pa.array, columns, types), *batch.columns[2:]],
                              ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "found", "kinds", "hashes", "repository", "owner"])


def find_secrets(docs: DataFrame, repository: Column, owner: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Candidates of every document, with those that a single owner has told apart.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the labelled, access-key and hex
    spans), spans (all spans as kind:start:end in code points, joined by commas), n_live and
    n_copied (values that one owner has, or several), one row per input row. An unlabelled string
    counts only if it has one owner. A null text is empty; a null owner is an owner of its own.
    """
    rows = stored(docs.select(F.col(doc_id).cast("long"), F.col(text), repository.cast("string").alias("repository"), owner.cast("string").alias("owner")).mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, found array<string>, kinds array<int>, hashes array<string>, "
               "repository string, owner string"), "candidates")
    each = rows.select(F.explode("hashes").alias("hash"), F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"))
    # Distinct pairs first: a string in a third of all rows becomes a row per owner and repository.
    owned = each.distinct().groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    key = F.xxhash64("doc_id", "found", "hashes")
    some = rows.where(F.size("found") > 0).select("doc_id", key.alias("key"), "found", "kinds", "hashes").distinct()
    spread = (some.select("doc_id", "key", F.posexplode(F.arrays_zip("found", "kinds", "hashes")))
              .select("doc_id", "key", "pos", "col.found", "col.kinds", F.col("col.hashes").alias("hash")).join(owned, "hash"))
    told = spread.groupBy("key").agg(
        F.sort_array(F.collect_list(F.when((F.col("kinds") < 3) | (F.col("owners") == 1), F.struct("pos", "found")))).alias("kept"),
        F.count_if(F.col("owners") == 1).alias("n_live"), F.count_if((F.col("owners") > 1) & (F.col("kinds") < 3)).alias("n_copied"))
    zero = F.lit(0).cast("long")
    return (rows.withColumn("key", F.when(F.size("found") > 0, key)).join(told, "key", "left")
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce(F.array_join("kept.found", ","), F.lit("")).alias("spans"),
                    F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_copied", zero).alias("n_copied")))
