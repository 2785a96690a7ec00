"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into tokens that cover its bytes. Where a token of the one and a token of
the other end at the same byte, the tokens so far form a closed group. The tokens that end within any
byte range make a ``Fragment``: an open start, closed groups and an open end. Fragments of
neighbouring ranges compose in any nesting, so a very long document is cut into ranges, which many
tasks align and a tree of small groups puts together.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarspark.llm.shared import stored
from solarspark.llm.text import buffer_of, slices
from solarspark.operators.dimensions import bounded_broadcast

#: Texts of more bytes are cut into ranges of this size.
RANGE_BYTES = 1 << 16
#: Neighbouring fragments that one task composes at a time.
FAN = 16
#: Runs of this many characters with or without white space are encoded by a library that takes longer for short ones.
LONG_RUN = 500
#: Different words that are encoded in one line, and bytes of texts that are aligned together.
WORDS_AT_ONCE, BYTES_AT_ONCE = 2000, 1 << 20
#: Bits of a token id inside the number of an id pair.
ID_BITS = 20

#: No token of either tokenizer spans a single space between two visible characters from left to right.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: Spaces that may share a token with white space before them.
SPACES = re.compile(r"^ | $|  |\s \s")
RUN = re.compile(r"\s+|\S+")

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"

NONE = np.zeros((0, 2), np.int64)  # tokens: id and the byte after the last
SEPARATORS = ",|;"


def match(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align tokens that start and end together: last token of ``a`` in each group, signs of the groups' text, links.

    A sign is an id times 3 plus the separator after it. A link is the row of its token in ``a`` and
    the number of its id pair.
    """
    reach = np.searchsorted(b[:, 1], a[:, 1])  # the token of b that holds the last byte of each one of a
    closes = b[reach, 1] == a[:, 1]
    last_a, last_b = np.flatnonzero(closes), reach[closes]
    # In the text, the tokens of a group follow those of both sides in all groups before it.
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    signs = np.empty(len(a) + len(b), np.int64)
    # After an id comes a comma, but after the last one of a group a bar (a) or a semicolon (b).
    signs[np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)] = 3 * a[:, 0] + closes
    ends = np.zeros(len(b), np.int64)
    ends[last_b] = 2
    signs[np.arange(len(b)) + np.repeat(last_a + 1, n_b)] = 3 * b[:, 0] + ends
    first = np.concatenate([[0], (reach + closes)[:-1]])
    n = reach + 1 - first
    of = np.repeat(np.arange(len(a)), n)
    other = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(len(of))
    return last_a, signs, of, a[of, 0] << ID_BITS | b[other, 0]


_written: list[str] = []  # the text of every sign, as far as needed yet


def text_of(signs: np.ndarray) -> str:
    table = _written
    table += [f"{i // 3}{SEPARATORS[i % 3]}" for i in range(len(table), int(signs.max(initial=-1)) + 1)]
    return "".join(map(table.__getitem__, signs.tolist()))[:-1]


@dataclass
class Fragment:
    """The aligned tokens that end within one byte range.

    ``head`` holds the tokens of both sides up to the first shared end; it is empty if the range begins
    at one. Without a shared end (``closed`` is false) it holds all tokens. ``tail`` holds those after the last one.
    """

    head: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    closed: bool = False
    groups: list[str] = field(default_factory=list)
    n_groups: int = 0
    links: list[np.ndarray] = field(default_factory=list)
    tail: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    n_a: int = 0
    n_b: int = 0
    whole: bool = True  # both tokenizers give the text's own bytes

    def close(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add the groups of tokens that start and end together, if any."""
        if len(a) or len(b):
            lasts, signs, _, links = match(a, b)
            self.groups.append(text_of(signs))
            self.links.append(links)
            self.n_groups += len(lasts)


def fragment(a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of the tokens that end within a range; ``a`` and ``b`` are in order."""
    out = Fragment(n_a=len(a), n_b=len(b))
    ends = np.intersect1d(a[:, 1], b[:, 1], assume_unique=True)
    if not len(ends):
        out.head = a, b
        return out
    cut = [np.searchsorted(t[:, 1], ends[[0, -1]], "right") for t in (a, b)]
    out.closed = True
    out.head, middle, out.tail = ((a[slice(*i)], b[slice(*j)]) for i, j in
                                  zip(*([(0, c[0]), (c[0], c[1]), (c[1], None)] for c in cut)))
    out.close(*middle)
    return out


def joined(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])


def compose(parts: Iterable[Fragment]) -> Fragment:
    """The fragment of neighbouring ranges, given in order; composing is associative."""
    out = Fragment()
    for p in parts:
        between = joined(out.tail if out.closed else out.head, p.head)
        if p.closed and out.closed:
            out.close(*between)
        elif out.closed:
            out.tail = between
        else:
            out.head = between
        if p.closed:
            out.closed, out.tail = True, p.tail
            out.groups += p.groups
            out.links += p.links
            out.n_groups += p.n_groups
        out.n_a, out.n_b, out.whole = out.n_a + p.n_a, out.n_b + p.n_b, out.whole and p.whole
    return out


def finish(f: Fragment) -> Fragment:
    """The fragment of a whole text, whose start is a shared end too."""
    return compose([Fragment(closed=True), f])


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the others follow from 256 on in byte order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts by two vocabulary files.

    The byte-level vocabulary numbers its tokens in the order of its merges, so that ids also rank them.
    """

    #: How byte-level vocabularies part a text before merging.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, byte_level_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        self.byte_level_file = byte_level_file
        with open(byte_level_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        ids = model["vocab"]
        merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_level_file} doesn't number its tokens in the order of its merges")
        byte_of = byte_characters()
        own = {*merged, *(ids[c] for c in byte_of)}  # without special tokens
        ranks = {bytes(byte_of[c] for c in t): i for t, i in ids.items() if i in own}
        self.a = tiktoken.Encoding("byte-level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        first = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            first[i] = token
        self.bytes = first, [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        if max(map(len, self.bytes)) > 1 << ID_BITS:
            raise ValueError(f"token ids need more than {ID_BITS} bits")
        self.sizes = [np.array([len(t) for t in side]) for side in self.bytes]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @cached_property
    def steady(self):
        """An encoder for long runs, for which the quick one takes time by the square of their length."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        from tokenizers import Tokenizer

        out = Tokenizer.from_file(self.byte_level_file)
        out.encode_special_tokens = True  # their strings in a text are ordinary text
        return out

    def _one_by_one(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        first = [self.a.encode_ordinary(" " + w) if max(map(len, RUN.findall(w)), default=0) < LONG_RUN
                 else self.steady.encode(" " + w, add_special_tokens=False).ids for w in words]
        second = self.b.encode(words, num_threads=1)
        for i, w in enumerate(words):
            if b"".join(map(self.bytes[1].__getitem__, second[i])) != b" " + w.encode():
                first[i] = second[i] = []
        return [np.array([*chain.from_iterable(x)], np.int64) for x in (first, second)], [np.array([len(i) for i in x], np.int64) for x in (first, second)]

    def _words(self, words: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides after a space, word after word, and their numbers; none for a word whose bytes change."""
        texts, sizes = words.to_pylist(), pc.binary_length(words).to_numpy() + 1
        line = " ".join(texts)
        if sizes.max() < LONG_RUN and not SPACES.search(line):  # as one line, its words give the same tokens
            found = [self.a.encode_ordinary(" " + line), self.b.encode(line)]
            if b"".join(map(self.bytes[1].__getitem__, found[1])) == b" " + line.encode():
                ids = [np.array(x, np.int64) for x in found]
                last = [np.searchsorted(np.cumsum(s[i]), np.cumsum(sizes), "right") for i, s in zip(ids, self.sizes)]
                return ids, [np.diff(x, prepend=0) for x in last]
        return self._one_by_one(texts)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Tokens of both sides, text after text, and their numbers per text.

        Each text follows a space. An empty text has no tokens, nor has one whose bytes a tokenizer changes.
        """
        parts = [[t] if SPACES.search(t) else t.split(" ") if t else [] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        coded = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()  # each word is encoded once
        del parts
        rows, words = coded.indices.to_numpy(), coded.dictionary
        found = [self._words(words.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids, length = ([np.concatenate([NONE[:, 0], *(f[k][side] for f in found)]) for side in (0, 1)] for k in (0, 1))
        changed = np.bincount(owner[length[1][rows] == 0], minlength=len(texts)) > 0
        rows, owner = rows[~changed[owner]], owner[~changed[owner]]
        tokens, counts = [], []
        for flat, length, sizes in zip(ids, length, self.sizes):
            first, n = np.cumsum(length) - length, length[rows]
            mine = flat[np.repeat(first[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            tokens.append(np.stack([mine, np.cumsum(sizes[mine])], axis=1))
            counts.append(np.bincount(owner, n, minlength=len(texts)).astype(np.int64))
        return tokens, counts


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The worker's own aligner, kept from task to task."""
    return Aligner(byte_level_file, piece_file)


def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values.astype(np.int64)))


def frame(key: pa.Array, counts: list[np.ndarray], groups: list[str], owner: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """Rows of ``COLUMNS`` after the key; ``owner`` is the row of each link."""
    found, times = np.unique(owner << 2 * ID_BITS | links, return_counts=True)
    ends = np.searchsorted(found, np.arange(1, len(key) + 1) << 2 * ID_BITS)
    sides = [lists(found & (1 << 2 * ID_BITS) - 1, ends), lists(times, ends)]
    return pa.RecordBatch.from_arrays([key, *map(pa.array, counts), pa.array(groups, pa.string()), *sides],
                                      ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_short(files: tuple[str, str]):
    """Aligns whole texts, many at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*files)
        for batch in batches:
            for first, last in slices(buffer_of(batch.column("text"))[1], BYTES_AT_ONCE):
                part = batch.slice(first, last - first)
                (a, b), counts = known.encode([t or "" for t in part.column("text").to_pylist()])
                lasts, signs, of, links = match(a, b)
                owner = np.repeat(np.arange(len(part)), counts[0])
                counts += [np.bincount(owner[x], minlength=len(part)) for x in (lasts, of)]
                at = np.cumsum(counts[0] + counts[1])
                groups = [text_of(signs[i:j]) for i, j in zip([0, *at], at)]
                yield frame(part.column("key"), counts, groups, owner[of], links)

    return run


def cut(range_bytes: int):
    """Cuts texts into byte ranges, each with all words that reach into it.

    A range ends every ``range_bytes`` bytes, wherever that falls within a token; a word that spans
    several such places is cut at the first alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row, text in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "text"))):
                words = GAP.split(text)
                starts = np.cumsum([0] + [1 + len(w.encode()) for w in words])
                at = np.arange(range_bytes, starts[-1], range_bytes)
                inside = np.searchsorted(starts, at, "right") - 1
                at = at[np.concatenate([[True], inside[1:] > inside[:-1]])] if len(at) else at
                edges = np.array([0, *at, starts[-1]])
                lo, hi = edges[:-1], edges[1:]
                first = np.searchsorted(starts, lo, "right") - 1
                last = np.searchsorted(starts, hi, "left")
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([key] * len(lo), batch.schema.field("key").type), "row": [row] * len(lo), "part": range(len(lo)),
                    "lo": lo, "hi": hi, "start": starts[first], "text": [" ".join(words[i:j]) for i, j in zip(first, last)]})

    return run


def range_fragment(known: Aligner, text: str, lo: int, hi: int, start: int) -> Fragment:
    """The fragment of the tokens that end after byte ``lo`` and up to ``hi``; ``text`` follows a space at ``start``."""
    tokens, _ = known.encode([text])
    moved = [t + [0, start] for t in tokens]
    out = fragment(*(t[(t[:, 1] > lo) & (t[:, 1] <= hi)] for t in moved))
    out.whole = len(moved[0]) > 0
    return out


def fragments(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*files)
        for batch in batches:
            found = [pickle.dumps(range_fragment(known, *x)) for x in zip(*(batch.column(c).to_pylist() for c in ("text", "lo", "hi", "start")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "row", "part")), pa.array(found, pa.binary())],
                                             ["key", "row", "part", "fragment"])

    return run


def compose_neighbours(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("part")
    whole = compose(pickle.loads(f) for f in rows.column("fragment").to_pylist())
    return pa.table({"key": rows.column("key")[:1], "row": rows.column("row")[:1], "part": pa.array([rows.column("part")[0].as_py() // FAN]),
                     "fragment": pa.array([pickle.dumps(whole)], pa.binary())})


def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, f in enumerate(batch.column("fragment").to_pylist()):
            f = finish(pickle.loads(f))
            links = np.concatenate(f.links) if f.whole and f.links else np.zeros(0, np.int64)
            counts = [np.array([n * f.whole]) for n in (f.n_a, f.n_b, f.n_groups, len(links))]
            yield frame(batch.column("key").slice(i, 1), counts, [";".join(f.groups) if f.whole else ""], np.zeros(len(links), np.int64), links)


def align(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The aligned tokens of every text, after a space, by a byte-level and a piece vocabulary.

    One row per row of ``docs``, repeated rows and null keys included: the key, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links (overlapping tokens of both), ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``: ids of both, group after group), and the id pairs of the links with their
    ``times``. A null or empty text, or one whose bytes a tokenizer changes, has no tokens: numbers
    are 0, the text and lists empty. Other columns of ``docs`` play no part.
    """
    files = byte_level_file, piece_file
    docs = docs.select(F.col(key).alias("key"), "text")
    kind = docs.schema["key"].dataType.simpleString()
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > range_bytes
    short = docs.where(~long).mapInArrow(align_short(files), f"key {kind}, {COLUMNS}")
    # Row numbers are given before the ranges are stored, so they hold if a task runs again.
    ranges = stored(docs.where(long).withColumn("row", F.monotonically_increasing_id())
                    .mapInArrow(cut(range_bytes), f"key {kind}, row long, part long, lo long, hi long, start long, text string"), "text-ranges")
    parts = ranges.agg(F.max("part")).first()[0]
    if parts is None:
        return short.withColumnRenamed("key", key)
    shape = f"key {kind}, row long, part long, fragment binary"
    level = ranges.repartition("row", "part").mapInArrow(fragments(files), shape)
    while parts:
        level = level.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(compose_neighbours, shape)
        parts //= FAN
    return short.unionByName(level.mapInArrow(finished, f"key {kind}, {COLUMNS}")).withColumnRenamed("key", key)


def link_scores(aligned: DataFrame, row: str) -> DataFrame:
    """How common the links of each row are among those of all rows.

    ``row`` names a unique column. Per row with links: ``count_sum``, the corpus-wide counts of its links'
    id pairs, added up, and ``n_best``, its links whose pair is the most frequent one of its second id.
    """
    links = aligned.select(row, F.inline(F.arrays_zip("pairs", "times")))
    totals = links.groupBy("pairs").agg(F.sum("times").alias("total"))
    # One second id meets at most as many first ids as the vocabulary holds.
    best = F.max("total").over(Window.partitionBy(F.col("pairs").bitwiseAND((1 << ID_BITS) - 1)))
    totals = stored(totals.withColumn("best", best), "id-pairs")
    return (links.join(bounded_broadcast(totals), "pairs").groupBy(row)
            .agg(F.sum(F.when(F.col("total") == F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("total")).alias("count_sum")))
