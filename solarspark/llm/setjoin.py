"""Exact Jaccard similarity join of the shingle sets of all texts, or of all their lines.

The method is a prefix join. The shingles of a set are put into one order for the whole corpus,
rare ones first; two sets can only reach the similarity if the first few shingles of each (the
prefix) share one. So only prefixes are shuffled, by shingle. How rare a shingle is comes from a
count sketch of fixed size; any order keeps the join exact.

Sets that are equal count as one (their fingerprints match). Where more than ``PAIRED`` different
sets meet in one shingle, not all their pairs are made. Each set is first compared with one leader
only, so that most of a large group is settled at once. What that leaves open is compared with the
others of its shingles, if their bitmaps allow it: the bits in which the bitmaps of two sets differ
are at most as many as the shingles that only one of them holds. So a pair that is dropped can't link.

Shingles are 53-bit hashes and sets 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarspark.llm.components import connected
from solarspark.llm.shared import bounded_batches, shuffle_partitions, stored
from solarspark.llm.text import buffer_of, hash_spans, leaves_no_memory, mix, shingles, slices, word_spans
from solarspark.llm.tokens import release
from solarspark.operators.dimensions import bounded_broadcast

#: Up to so many different sets in one shingle are compared pair by pair.
PAIRED = 2
_FLUSH = 1 << 20
#: Postings and units that a task sends on together; the rows they make stay far below a megabyte.
_SENT = 1 << 18
_TOKEN = np.uint64(2**53 - 1)
#: Cells of the count sketch, and how many of them travel in one row.
CELLS = 1 << 20
_PART = 1 << 16

POSTING = np.dtype([("token", "<u8"), ("set", "<i8"), ("n", "<u4")])
UNIT = ["doc", "text_hash", "line", "set", "n"]


@dataclass(frozen=True)
class Rule:
    """Two sets link when ``over`` * intersection >= ``at_least`` * union."""

    k: int = 5
    at_least: int = 80
    over: int = 100
    by_line: bool = False

    @property
    def bits(self) -> list[str]:
        """Columns of a set's bitmap, 64 bits each; lines have small sets."""
        return ["b0"] if self.by_line else [f"b{i}" for i in range(8)]

    @property
    def unit(self) -> np.dtype:
        return np.dtype([(c, "<i8") for c in [*UNIT, *self.bits]])


@dataclass
class Sets:
    """Shingle sets of up to 256 units: shingles of all units in a row, each unit's in order."""

    row: np.ndarray
    line: np.ndarray
    n: np.ndarray
    set: np.ndarray
    first: np.ndarray
    tokens: np.ndarray


def unit_sets(column: pa.Array, rule: Rule, levels: np.ndarray | None = None) -> Iterator[Sets]:
    """Sets of every unit of a text column; units without words have size 0 and fingerprint 0."""
    data_all, offsets = buffer_of(column)
    for a, b in slices(offsets):
        data, cuts = data_all[offsets[a] : offsets[b]], offsets[a:b] - offsets[a]
        if rule.by_line:
            newlines = np.flatnonzero(data == 10) + 1
            starts = np.concatenate([newlines, cuts])
            order = np.argsort(starts, kind="stable")
            is_text = np.concatenate([np.zeros(len(newlines), bool), np.ones(len(cuts), bool)])[order]
            starts, row = starts[order], np.cumsum(is_text) - 1
            line = np.arange(len(starts)) - np.flatnonzero(is_text)[row]
        else:
            starts, row, line = cuts, np.arange(b - a), np.zeros(b - a, np.int64)
        w0, w1 = word_spans(data, cuts)
        unit = np.searchsorted(starts, w0, "right") - 1
        hashes, unit = shingles(hash_spans(data, w0, w1), unit, len(starts), rule.k)
        tokens = hashes >> np.uint64(11)
        if levels is not None:
            tokens |= levels[tokens & np.uint64(CELLS - 1)].astype(np.uint64) << np.uint64(53)
        groups = np.arange(0, len(starts), 256)
        for g, lo, hi in zip(groups, np.searchsorted(unit, groups), np.searchsorted(unit, groups + 256)):
            size = min(256, len(starts) - g)
            keys = np.sort(tokens[lo:hi] | ((unit[lo:hi] - g).astype(np.uint64) << np.uint64(56)))
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
            n = np.bincount((keys >> np.uint64(56)).astype(np.int64), minlength=size)
            first, keys = np.cumsum(n) - n, keys & np.uint64(2**56 - 1)
            marks, full = np.zeros(size, np.uint64), n > 0
            if len(keys):
                marks[full] = mix(np.add.reduceat(mix((keys & _TOKEN) + np.uint64(1)), first[full]) + n[full].astype(np.uint64)) | np.uint64(1)
            yield Sets(row[g : g + size] + a, line[g : g + size], n, marks.view(np.int64), first, keys)


def _count_cells(rule: Rule):
    """Per task, count the shingles of all units in the cells of one sketch."""

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()  # a join needs the memory and no tokenizer
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for s in unit_sets(batch.column(0), rule):
                np.add.at(cells, (s.tokens & np.uint64(CELLS - 1)).astype(np.int64), 1)
        # A count past 65,535 in one task is in the highest level anyway.
        parts = np.minimum(cells, 65535).astype("<u2").reshape(-1, _PART)
        if cells.any():
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "cells"])

    return run


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, 0) + np.frombuffer(cells.as_buffer(), "<u2").astype(np.int64)
    if sums:
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([c.tobytes() for c in sums.values()])], ["part", "cells"])


def shingle_levels(docs: DataFrame, rule: Rule, text: str = "text") -> np.ndarray:
    """For every cell of the sketch a level from 0 (rare) to 7, doubling counts apart.

    Its size is the same for any corpus. Shingles that share a cell share its level.
    """
    parts = len(range(0, CELLS, _PART))
    summed = (docs.select(text).mapInArrow(_count_cells(rule), "part int, cells binary")
              .repartition(parts, "part").mapInArrow(_add_cells, "part int, cells binary"))
    cells = np.zeros((parts, _PART), np.int64)
    with bounded_batches(docs.sparkSession):
        rows = summed.collect()
    for row in rows:
        cells[row.part] = np.frombuffer(row.cells, np.int64)
    cells = cells.ravel()
    return np.clip(np.log2(np.maximum(cells, 1) / max(1.0, cells.mean())), 0, 7).astype(np.uint8)


def bitmaps(s: Sets, words: int) -> np.ndarray:
    """Bit i of a set's bitmap tells whether an odd number of its shingles falls on i."""
    size = 64 * words
    at = np.repeat(np.arange(len(s.n)) * size, s.n) + (s.tokens & np.uint64(size - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=len(s.n) * size).reshape(len(s.n), size) & 1, axis=1).view(np.int64)


def _emit_postings(rule: Rule, levels, buckets: int):
    """Rows (bucket, postings, units): the prefixes of a task's sets, dealt by shingle."""

    def flush(postings: list[np.ndarray], units: list[np.ndarray]) -> pa.RecordBatch:
        unit, post = np.concatenate(units), np.concatenate(postings)
        _, start, which = np.unique(post["set"], return_index=True, return_inverse=True)
        size = post["n"] - (-(-post["n"].astype(np.int64) * rule.at_least // rule.over)) + 1
        post = post[np.arange(len(post)) < start[which] + size]  # equal sets tell the same: keep the first
        where = (post["token"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(where, kind="stable")
        post, cuts = post[order], np.searchsorted(where[order], np.arange(buckets + 1))
        shares = np.linspace(0, len(unit), buckets + 1).astype(int)
        rows = [(i, post[cuts[i] : cuts[i + 1]].tobytes(), unit[shares[i] : shares[i + 1]].tobytes()) for i in range(buckets) if cuts[i] < cuts[i + 1] or shares[i] < shares[i + 1]]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "postings", "units"])

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, units, held = [], [], 0
        for batch in batches:
            doc, text_hash = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for s in unit_sets(batch.column(2), rule, levels.value):
                use = np.ones(len(s.n), bool) if not rule.by_line else s.n > 0
                unit = np.zeros(int(use.sum()), rule.unit)
                unit["doc"], unit["text_hash"] = doc[s.row[use]], text_hash[s.row[use]]
                unit["line"], unit["set"], unit["n"] = s.line[use], s.set[use], s.n[use]
                for name, words in zip(rule.bits, bitmaps(s, len(rule.bits)).T):
                    unit[name] = words[use]
                units.append(unit)
                # A set too small to link with a different one is complete with its fingerprint.
                able = s.n * (rule.over - rule.at_least) >= max(1, rule.at_least)
                n = s.n[able]
                size = n - -(-n * rule.at_least // rule.over) + 1
                at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                post = np.zeros(len(at), POSTING)
                post["token"] = s.tokens[np.repeat(s.first[able], size) + at] & _TOKEN
                post["set"], post["n"] = np.repeat(s.set[able], size), np.repeat(n, size)
                postings.append(post)
                held += len(post) + len(unit)
                if held > _SENT:
                    yield flush(postings, units)
                    postings, units, held = [], [], 0
        if held:
            yield flush(postings, units)

    return run


def near_in_size(na: np.ndarray, nb: np.ndarray, rule: Rule) -> np.ndarray:
    return np.minimum(na, nb) * rule.over >= np.maximum(na, nb) * rule.at_least


def need_in_prefix(na: np.ndarray, nb: np.ndarray, rule: Rule) -> np.ndarray:
    """How many shingles the prefixes of two linked sets share at least.

    The set whose prefix ends first has all it shares with the other up to there in both
    prefixes, and after it at most ceil(similarity * n) - 1 shingles.
    """
    common = -(-(na + nb) * rule.at_least // (rule.at_least + rule.over))
    return common + 1 + (-rule.at_least * np.maximum(na, nb) // rule.over)


def _counted(pairs: list[tuple[np.ndarray, ...]], rule: Rule) -> pa.RecordBatch:
    """One row per pair of sets: how many shingles they share here, how many they need in all."""
    a, b, need = (np.concatenate(x) for x in zip(*pairs))
    order = np.lexsort((b, a))
    a, b, need = a[order], b[order], need[order]
    edge = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]]))
    return _rows(1, rule, a[edge[:-1]], b[edge[:-1]], np.diff(edge), need[edge[:-1]])


def _rows(kind: int, rule: Rule, *columns: np.ndarray) -> pa.RecordBatch:
    n, names = len(columns[0]), [*"abcde", *rule.bits]
    filled = [pa.array(np.asarray(c).astype(np.int64)) for c in columns] + [pa.nulls(n, pa.int64())] * (len(names) - len(columns))
    return pa.record_batch([pa.array(np.full(n, kind, np.int32)), *filled], ["kind", *names])


def _meet(rule: Rule):
    """Rows by kind. 0: units. 1: pairs of near sizes, with the shingles they share here and need in
    all. 2: the sets in crowded shingles."""

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for postings, units in zip(batch.column(1), batch.column(2)):
                unit = np.frombuffer(units.as_buffer(), rule.unit)
                if len(unit):
                    yield _rows(0, rule, *(unit[c] for c in unit.dtype.names))
                parts.append(np.frombuffer(postings.as_buffer(), POSTING))
        post = np.concatenate(parts) if parts else np.zeros(0, POSTING)
        post = post[np.argsort(post["token"], kind="stable")]
        same = post["token"][1:] == post["token"][:-1]
        post = post[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(post) else post
        post = post[np.lexsort((post["set"], post["token"]))]
        if len(post):
            new = (post["token"][1:] != post["token"][:-1]) | (post["set"][1:] != post["set"][:-1])
            post = post[np.concatenate([[True], new])]
        if not len(post):
            return
        edge = np.flatnonzero(np.concatenate([[True], post["token"][1:] != post["token"][:-1], [True]]))
        size = np.repeat(np.diff(edge), np.diff(edge))
        n = post["n"].astype(np.int64)
        left = np.repeat(edge[1:], np.diff(edge)) - np.arange(len(post)) - 1
        few = np.flatnonzero((size > 1) & (size <= PAIRED))
        pairs, held = [], 0
        for step in range(1, PAIRED):
            few = few[left[few] >= step]
            if not len(few):
                break
            pair = few[near_in_size(n[few], n[few + step], rule)]
            pairs.append((post["set"][pair], post["set"][pair + step], need_in_prefix(n[pair], n[pair + step], rule)))
            held += len(pair)
            if held > _FLUSH:
                yield _counted(pairs, rule)
                pairs, held = [], 0
        if held:
            yield _counted(pairs, rule)
        many = np.flatnonzero(size > PAIRED)
        if len(many):
            yield _rows(2, rule, post["token"][many], post["set"][many], n[many])

    return run


def outline(tokens: np.ndarray) -> bytes:
    """The size of a set and a bitmap of about as many bits, each telling whether an odd number of shingles falls on it."""
    size = 1 << max(6, (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.int64(len(tokens)).tobytes() + np.packbits(odd.astype(bool)).tobytes()


def outlines_allow(x: pa.Buffer, y: pa.Buffer, rule: Rule) -> bool:
    """Whether two outlines leave room for a link: they differ in at most as many bits as the sets in shingles."""
    n = int(np.frombuffer(x, np.int64, 1)[0] + np.frombuffer(y, np.int64, 1)[0])
    x, y = sorted((np.frombuffer(x, np.uint8, offset=8), np.frombuffer(y, np.uint8, offset=8)), key=len)
    apart = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())
    return apart * (rule.over + rule.at_least) <= n * (rule.over - rule.at_least)


def sets_link(x: pa.Buffer, y: pa.Buffer, rule: Rule) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    both = np.sort(np.concatenate([x, y]))
    common = int((both[1:] == both[:-1]).sum())
    return rule.over * common >= rule.at_least * (len(x) + len(y) - common)


def _needed_sets(rule: Rule, form: Callable[[np.ndarray], bytes]):
    """The shingle sets, in that form, of the lines that each row names (of the whole text: line 0)."""

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1)
            owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            keys = owner * 2**32 + wanted.flatten().to_numpy()
            for s in unit_sets(batch.column(0), rule):
                use = np.flatnonzero(np.isin(s.row * 2**32 + s.line, keys) & (s.n > 0))
                if len(use):
                    found = [form(s.tokens[s.first[i] : s.first[i] + s.n[i]]) for i in use]
                    yield pa.record_batch([pa.array(s.set[use]), pa.array(found, pa.binary())], ["set", "tokens"])

    return run


def _compare(rule: Rule, holds: Callable[[pa.Buffer, pa.Buffer, Rule], bool]):
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [holds(x.as_buffer(), y.as_buffer(), rule) for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _holding(pairs: DataFrame, met: Met, rule: Rule, form: Callable[[np.ndarray], bytes],
             holds: Callable[[pa.Buffer, pa.Buffer, Rule], bool]) -> DataFrame:
    """Those of ``pairs`` (a, b) for which ``holds`` is true of their sets in that form.

    Sets are made anew from one text each, for the sets in question only.
    """
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    places = (met.units.join(sets, "set", "left_semi").groupBy("set")
              .agg(F.min(F.struct("doc", "text_hash", "line")).alias("at"))
              .groupBy("at.doc", "at.text_hash").agg(F.collect_list("at.line").alias("lines")))
    texts = met.docs.join(bounded_broadcast(stored(places, "places"), 16 << 20), ["doc", "text_hash"]).select("text", "lines")
    found = stored(texts.mapInArrow(_needed_sets(rule, form), "set long, tokens binary").dropDuplicates(["set"]), "sets")
    both = (pairs.join(found.select(F.col("set").alias("a"), F.col("tokens").alias("x")), "a")
            .join(found.select(F.col("set").alias("b"), F.col("tokens").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(_compare(rule, holds), "a long, b long")


def _verified(pairs: DataFrame, met: Met, rule: Rule) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets reach the similarity.

    The sets of whole texts can be large, so only those that their outlines leave open are sent.
    """
    if not rule.by_line:
        pairs = stored(_holding(pairs, met, rule, outline, outlines_allow), "open")
    return _holding(pairs, met, rule, np.ndarray.tobytes, sets_link)


PLACE = ("doc", "line", "text_hash")


@dataclass(frozen=True)
class Met:
    """What the prefixes of a corpus tell.

    ``docs``: doc, text_hash, text. ``units``: doc, text_hash, line, set, n and bitmaps. ``pairs``:
    sets (a, b) that may link. ``crowded``: one row per set in crowded shingles, with those shingles
    (``at``), its size, its bitmap, its ``place``, the first (doc, line, text_hash), and ``met``, how
    many shingles of its prefix any other set has in its own, ``few`` of them not crowded.
    """

    docs: DataFrame
    units: DataFrame
    pairs: DataFrame
    crowded: DataFrame


def meet(docs: DataFrame, rule: Rule, doc_id: str = "doc_id", text: str = "text") -> Met:
    """Bring the sets of ``docs`` together by the shingles of their prefixes.

    Ids are whole numbers; rows without an id take no part. Units without words have size 0; among
    lines they are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).where("doc IS NOT NULL")
    levels = spark.sparkContext.broadcast(shingle_levels(docs, rule))
    buckets = shuffle_partitions(spark)
    met = (docs.mapInArrow(_emit_postings(rule, levels, buckets), "bucket int, postings binary, units binary")
           .repartition(buckets, "bucket").mapInArrow(_meet(rule), ", ".join(["kind int", *(f"{c} long" for c in [*"abcde", *rule.bits])])))
    met = stored(met, "met")
    units = met.where("kind = 0").select(*(F.col(x).alias(y) for x, y in zip("abcde", UNIT)), *rule.bits)
    # A pair that also meets in crowded shingles may be counted short here; the crowded ones have it.
    shared = met.where("kind = 1").groupBy("a", "b").agg(F.sum("c").alias("c"), F.max("d").alias("d"))
    pairs = stored(shared.where("c >= d").select("a", "b"), "pairs")
    crowded = (met.where("kind = 2").groupBy(F.col("b").alias("set"))
               .agg(F.max("c").alias("n"), F.collect_list("a").alias("at")))
    whole = units.groupBy("set").agg(F.min(F.struct(*PLACE)).alias("place"), *(F.first(b).alias(b) for b in rule.bits))
    elsewhere = met.where("kind = 1").select(F.explode(F.array("a", "b")).alias("set"), "c").groupBy("set").agg(F.sum("c").alias("few"))
    crowded = (crowded.join(whole, "set").join(elsewhere, "set", "left")
               .withColumn("few", F.coalesce("few", F.lit(0))).withColumn("met", F.size("at") + F.col("few")))
    return Met(docs, units, pairs, stored(crowded, "crowded"))


def _apart(x: str, y: str, rule: Rule) -> Column:
    """The number of bits in which two bitmaps differ."""
    return sum((F.bit_count(F.col(x + b).bitwiseXOR(F.col(y + b))) for b in rule.bits), F.lit(0))


def _needed(x: str, y: str, rule: Rule) -> Column:
    """``need_in_prefix`` of two sets."""
    n, m = F.col(f"{x}n"), F.col(f"{y}n")
    common = F.ceil((n + m) * rule.at_least / F.lit(rule.at_least + rule.over) - 1e-9)
    return common + 1 - F.ceil(F.greatest(n, m) * rule.at_least / F.lit(rule.over) - 1e-9)


def _sharing_enough(met: DataFrame, a: Column, b: Column, rule: Rule) -> DataFrame:
    """Pairs (a, b) from rows of one shared shingle each, if the prefixes can share as many as they need."""
    return (met.groupBy(a.alias("a"), b.alias("b"))
            .agg(F.count("*").alias("here"), F.max(_needed("x_", "", rule) - F.least("x_few", "few")).alias("need"))
            .where("here >= need").select("a", "b"))


def _may_link(x: str, y: str, rule: Rule) -> Column:
    """Whether sizes, prefixes and bitmaps of two sets leave room for a link.

    The prefixes of linked sets share at least so many shingles as ``need_in_prefix`` tells.
    """
    n, m = F.col(f"{x}n"), F.col(f"{y}n")
    near = F.least(n, m) * rule.over >= F.greatest(n, m) * rule.at_least
    near &= F.least(f"{x}met", f"{y}met") >= _needed(x, y, rule)
    return near & (_apart(x, y, rule) * (rule.over + rule.at_least) <= (n + m) * (rule.over - rule.at_least))


def _named(prefix: str, *columns: str) -> list[Column]:
    return [F.col(c).alias(prefix + c) for c in columns]


def with_leaders(crowded: DataFrame, rank: Column, rule: Rule) -> DataFrame:
    """One pair (set, leader) for each set that may link with a leader of its crowded shingles.

    A shingle's leader is its set of least ``rank``; a set takes the leader whose bitmap is nearest.
    """
    each = crowded.select("set", "n", "met", *rule.bits, rank.alias("rank"), F.explode("at").alias("token"))
    lead = each.groupBy("token").agg(F.min(F.struct("rank", "set", "n", "met", *rule.bits)).alias("lead")).select("token", *(
        F.col(f"lead.{c}").alias(f"l_{c}") for c in ("set", "n", "met", *rule.bits)))
    led = each.join(lead, "token").where((F.col("set") != F.col("l_set")) & _may_link("", "l_", rule))
    best = led.groupBy("set").agg(F.min(F.struct(_apart("", "l_", rule).alias("apart"), "l_set")).alias("best")).select("set", F.col("best.l_set").alias("x_set"))
    # Bitmaps of very large sets are full, so the prefixes of the chosen pairs are compared as well.
    prefix = crowded.select("set", "n", "few", "at")
    both = best.join(prefix, "set").join(prefix.select(*_named("x_", *prefix.columns)), "x_set")
    shared = F.size(F.array_intersect("at", "x_at")) + F.least("few", "x_few")
    return both.where(shared >= _needed("x_", "", rule)).select("set", F.col("x_set").alias("leader"))


def _ordered(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def similar_sets(docs: DataFrame, rule: Rule, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The units of ``docs`` (see ``Met``) and the groups of linked sets (set, root).

    A set without links to different sets has no row among the groups.
    """
    met = meet(docs, rule, doc_id, text)
    # Among edited copies, the one that shares most of its prefix is nearest to the original.
    own = F.col("n") - F.ceil(F.col("n") * rule.at_least / F.lit(rule.over) - 1e-9) + 1 - F.col("met")
    led = with_leaders(met.crowded, own, rule).select(*_ordered("set", "leader"))
    pairs = stored(met.pairs.union(led).distinct(), "pairs")
    links = stored(_verified(pairs, met, rule), "links")
    groups = connected(links)
    more = stored(_across_groups(met.crowded, groups, rule).join(pairs, ["a", "b"], "left_anti"), "across")
    if not more.isEmpty():
        groups = connected(links.union(_verified(more, met, rule)))
    return met.units, groups


def _across_groups(crowded: DataFrame, groups: DataFrame, rule: Rule) -> DataFrame:
    """Pairs from different groups that meet in crowded shingles and may link.

    One side of each pair lies outside the shingle's largest group.
    """
    placed = crowded.join(groups, "set", "left").withColumn("root", F.coalesce("root", "set")).withColumn("token", F.explode("at")).drop("at")
    sizes = placed.groupBy("token", "root").count()
    main = sizes.groupBy("token").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("k")).where("k > 1").drop("k")
    placed = placed.join(main, "token")
    x = placed.where("root <> main").select("token", *_named("x_", "set", "n", "met", "few", "root", *rule.bits))
    met = x.join(placed, (x["token"] == placed["token"]) & (F.col("x_root") != F.col("root"))
                 & ((F.col("root") == F.col("main")) | (F.col("x_set") < F.col("set"))) & _may_link("x_", "", rule))
    return _sharing_enough(met, F.least("x_set", "set"), F.greatest("x_set", "set"), rule)


def repeating_sets(docs: DataFrame, rule: Rule, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The units of ``docs`` (see ``Met``) and the sets (set) that link with one that stands earlier.

    A set stands where its first unit does, by document id, line and text hash.
    """
    met = meet(docs, rule, doc_id, text)
    ends = met.pairs.select(F.explode(F.array("a", "b")).alias("set"))
    place = stored(met.units.join(ends, "set", "left_semi").groupBy("set").agg(F.min(F.struct(*PLACE)).alias("place")), "standing")
    at_a, at_b = (place.select(F.col("set").alias(x), F.col("place").alias(f"{x}_at")) for x in "ab")
    swap = F.col("a_at") < F.col("b_at")
    later = met.pairs.join(at_a, "a").join(at_b, "b").select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"),
                                                             F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"))
    # A leader stands first in its shingle, so a set that links with it is settled.
    tried = stored(later.union(with_leaders(met.crowded, F.col("place"), rule)).distinct(), "pairs")
    settled = stored(_verified(tried, met, rule).select(F.col("a").alias("set")).distinct(), "settled")
    each = met.crowded.withColumn("token", F.explode("at")).drop("at")
    x = each.join(settled, "set", "left_anti").select(F.col("token").alias("x_token"), *_named("x_", "set", "n", "met", "few", "place", *rule.bits))
    seen = x.join(each, (F.col("x_token") == F.col("token")) & (F.col("place") < F.col("x_place")) & _may_link("x_", "", rule))
    more = _sharing_enough(seen, F.col("x_set"), F.col("set"), rule).join(tried, ["a", "b"], "left_anti")
    return met.units, settled.union(_verified(stored(more, "more"), met, rule).select("a")).distinct()
