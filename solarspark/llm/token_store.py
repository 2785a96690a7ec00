"""Token ids of a corpus in compressed blocks that can be read at any position.

A store is a Parquet folder with one row per block of consecutive documents, in ascending order of
id. A block is compressed by Re-Pair: frequent pairs of neighbouring ids are replaced by new
symbols, again and again, and each rule is stored with the number of ids it stands for. Sums of
those numbers lead from a position in the block to the symbol that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarspark.llm.text import ranges
from solarspark.llm.tokens import encoder

#: Ids in a block, up to one document more.
BLOCK = 1 << 20
#: Bytes of text that are encoded together; the more, the fewer words are looked up twice.
SLICE = 1 << 24
#: Rules made at once, for the most frequent pairs of the moment.
RULES = 4096
#: A rule takes the room of four symbols, and each pair it replaces saves one.
FREQUENT = 5
#: An odd factor whose products differ in their high bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = ("shard int, block int, n_ids long, n_terminals int, docs binary, ends binary, rules binary, sizes binary, "
          "low binary, high binary")


def compress(ids: np.ndarray, n_terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs of symbols) of ``ids``; rule i makes symbol n_terminals + i.

    Each round replaces the most frequent pairs of the moment together, from the left where
    they overlap, until no pair is frequent enough to save room. A pair of older symbols never
    becomes more frequent, so rare ones aren't counted again.
    """
    symbols, rules, top = ids.astype(np.uint32), np.zeros((0, 2), np.uint32), n_terminals
    live = np.arange(max(0, len(symbols) - 1))  # where a pair starts that may be frequent
    slot = lambda x: ((x * SPREAD) >> np.uint64(44)).view(np.int64)
    while True:
        pairs = (symbols[live].astype(np.uint64) << np.uint64(32)) | symbols[live + 1]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])) if len(pairs) else np.zeros(1, int)
        n, distinct = np.diff(edge), ordered[edge[:-1]]
        frequent = chosen = np.flatnonzero(n >= FREQUENT)
        if len(chosen) > RULES:
            chosen = np.sort(chosen[np.argsort(-n[chosen], kind="stable")[:RULES]])
        if not len(chosen):
            break
        new = distinct[chosen]
        table = np.full(1 << 20, -1, np.int32)
        table[slot(distinct[frequent])] = len(new)  # frequent, but left for a later round
        table[slot(new)] = np.arange(len(new))
        found = table[slot(pairs)]
        later, maybe = [live[found == len(new)]], np.flatnonzero(found.view(np.uint32) < len(new))
        at, pairs, rule = live[maybe], pairs[maybe], found[maybe]
        other = np.flatnonzero(new[rule] != pairs)  # two pairs can share a slot
        if len(other):
            rule[other] = np.minimum(np.searchsorted(new, pairs[other]), len(new) - 1)
            hit = new[rule] == pairs
            later.append(at[~hit])
            at, rule = at[hit], rule[hit]
        # Of matches that follow each other directly, every second one starts inside another.
        start = np.concatenate([[True], at[1:] != at[:-1] + 1])
        free = (at - at[np.flatnonzero(start)][np.cumsum(start) - 1]) % 2 == 0
        at, rule = at[free], rule[free]
        symbols[at] = top + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        again = np.zeros(len(symbols), bool)
        again[np.concatenate([*later, at])] = True
        symbols, again = symbols[keep], again[keep]
        again[:-1] |= symbols[1:] >= top
        live = np.flatnonzero(again[:-1])
        rules = np.concatenate([rules, np.stack([new >> np.uint64(32), new & np.uint64(2**32 - 1)], 1).astype(np.uint32)])
        top += len(new)
    return symbols, rules


def rule_sizes(rules: np.ndarray, n_terminals: int) -> np.ndarray:
    """How many ids each rule stands for."""
    sizes = np.ones(n_terminals + len(rules), np.int64)
    done = 0
    while done < len(rules):  # rules of one round use only earlier ones, so whole rounds go at once
        ready = rules[done:].max(1) < n_terminals + done
        upto = done + (len(ready) if ready.all() else int(np.argmin(ready)))
        sizes[n_terminals + done : n_terminals + upto] = sizes[rules[done:upto]].sum(1)
        done = upto
    return sizes[n_terminals:]


def expand(symbols: np.ndarray, rules: np.ndarray, n_terminals: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; each distinct symbol is worked out once."""
    used = np.zeros(n_terminals + len(rules), bool)
    used[symbols] = True
    parts = np.flatnonzero(used).astype(np.uint32)
    size = np.concatenate([np.ones(n_terminals, np.int64), rule_sizes(rules, n_terminals)])
    first = np.zeros(len(used), np.int64)
    first[parts] = np.cumsum(size[parts]) - size[parts]
    while (deep := parts >= n_terminals).any():
        at = np.arange(len(parts)) + np.cumsum(deep) - deep
        out = np.empty(len(parts) + int(deep.sum()), np.uint32)
        out[at] = parts
        pair = rules[parts[deep] - n_terminals]
        out[at[deep]], out[at[deep] + 1] = pair[:, 0], pair[:, 1]
        parts = out
    return parts[ranges(first[symbols], size[symbols])]


class Block:
    """One stored block; ``row`` maps the columns of the store to values."""

    def __init__(self, row: dict):
        self.n_terminals = row["n_terminals"]
        self.docs = np.frombuffer(row["docs"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.sizes = np.frombuffer(row["sizes"], "<u4")
        self.symbols = np.frombuffer(row["low"], "<u2").astype(np.uint32) | (np.frombuffer(row["high"], "u1").astype(np.uint32) << 16)

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids at positions from ``start`` to ``stop``; only the symbols that hold them are expanded."""
        size = np.ones(len(self.symbols), np.int64)
        deep = self.symbols >= self.n_terminals
        size[deep] = self.sizes[self.symbols[deep] - self.n_terminals]
        ends = np.cumsum(size)
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        a, b = np.searchsorted(ends, [start, stop - 1], "right") if stop > start else (0, -1)
        got = expand(self.symbols[a : b + 1], self.rules, self.n_terminals)
        skip = start - int(ends[a] - size[a]) if stop > start else 0
        return got[skip : skip + stop - start]


def _write(tokenizer: str, end_id: int, n_terminals: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, True).encode_column, np.array([end_id], "<u4").tobytes()
        docs, texts, held, block = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            symbols, rules = compress(ids, n_terminals)
            ends = np.cumsum([len(t) // 4 for t in texts])
            row = {"shard": shard, "block": block, "n_ids": len(ids), "n_terminals": n_terminals,
                   # An id can be null; its place then holds the smallest number.
                   "docs": np.array([-(2**63) if d is None else d for d in docs], "<i8").tobytes(), "ends": ends.astype("<i8").tobytes(),
                   "rules": rules.astype("<u4").tobytes(), "sizes": rule_sizes(rules, n_terminals).astype("<u4").tobytes(),
                   "low": (symbols & 0xFFFF).astype("<u2").tobytes(), "high": (symbols >> 16).astype("u1").tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 6]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            shard = batch.column(2)[0].as_py() if batch.num_rows else 0
            # The encoder comes first: it frees its memory when it is asked for one text more than there are.
            for ids, doc in zip(encode(batch.column(1), SLICE), batch.column(0).to_pylist()):
                docs.append(doc)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= BLOCK:
                    yield flush()
                    docs, texts, held, block = [], [], 0, block + 1
        if docs:
            yield flush()

    return run


def write_store(docs: DataFrame, path: str, tokenizer: str, n_terminals: int, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending order of ``doc_id``.

    ``tokenizer`` is the path of a byte-level vocabulary with ids below ``n_terminals``. Null
    texts count as empty; rows with a null id come first; repeated rows are stored as often.
    """
    rows = (docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
            .repartitionByRange("doc").sortWithinPartitions("doc").withColumn("shard", F.spark_partition_id()))
    rows.mapInArrow(_write(tokenizer, end_id, n_terminals), BLOCKS).write.parquet(path)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row)
            ids, start = block.ids().astype("<u4"), np.concatenate([[0], block.ends[:-1]])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(start, block.ends)]
            doc = pa.array(block.docs, mask=block.docs == -(2**63))
            yield pa.record_batch([pa.array(np.full(len(sums), row["shard"], np.int32)), pa.array(np.full(len(sums), row["block"], np.int32)),
                                   doc, pa.array(start), pa.array(block.ends - start), pa.array(sums, pa.int64())],
                                  ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"])


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: doc_id, start (ids of all documents before), n_tokens and ids_crc32 of each."""
    store = spark.read.schema(BLOCKS).parquet(path)
    blocks = store.select("shard", "block", "n_ids")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row per task that wrote
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    inner = Window.partitionBy("shard").orderBy("block")
    first = blocks.select("shard", "block", (F.sum("n_ids").over(inner) - F.col("n_ids")).alias("inner")).join(shards, "shard")
    found = store.mapInArrow(_digest, "shard int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(first, ["shard", "block"]).select("doc_id", (F.col("before") + F.col("inner") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
