"""Packing tokenized documents into fixed-length training sequences with little empty space.

Which lengths share a sequence is planned on the histogram of lengths, whose size is bounded by
the sequence length, whatever the size of the corpus. Long lengths are packed by the configuration
linear program: find fractional amounts of patterns (sets of lengths that fit one sequence) that
cover all pieces with the fewest sequences. It is solved by multiplicative weights: each round
prices the lengths by how far they are from being covered, finds the most valuable pattern by
dynamic programming, and takes some of it. Amounts are rounded down; the gaps in each pattern and
what rounding leaves are filled by best fit, for which the short lengths are kept. Documents then find their places by their rank among
those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solarspark.llm.shared import stored
from solarspark.llm.text import leaves_no_memory
from solarspark.llm.tokens import encoder

#: Lengths of at most this share of a sequence fill gaps instead of taking part in the program.
SHORT = 0.25
GROUPS = 48
ROUNDS = 400

Run = tuple[int, tuple[int, ...]]


def best_pattern(value: np.ndarray, size: np.ndarray, room: int) -> np.ndarray:
    """How often to take each item so that sizes fit ``room`` and the value is greatest."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(size)
    value, size = value[order], size[order]
    usable = np.searchsorted(size, np.arange(room + 1), "right")
    for r in range(1, room + 1):
        best[r] = best[r - 1]
        if usable[r]:
            gain = best[r - size[: usable[r]]] + value[: usable[r]]
            i = int(np.argmax(gain))
            if gain[i] > best[r]:
                best[r], taken[r] = gain[i], i
    counts, r = np.zeros(len(size), np.int64), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            counts[order[taken[r]]] += 1
            r -= size[taken[r]]
    return counts


def fractional_cover(size: np.ndarray, demand: np.ndarray, room: int, rounds: int = ROUNDS, step: float = 0.25) -> list[tuple[float, np.ndarray]]:
    """Patterns and amounts that cover ``demand`` of each size with nearly the fewest sequences."""
    amounts: dict[tuple[int, ...], float] = defaultdict(float)
    covered = np.zeros(len(size))
    for _ in range(rounds):
        weight = np.exp(-(covered - covered.min()) / step) / demand
        pattern = best_pattern(weight, size, room)
        used = pattern > 0
        amount = step * (demand[used] / pattern[used]).min()
        covered += amount * pattern / demand
        amounts[tuple(pattern)] += amount
    return [(a / covered.max(), np.array(p)) for p, a in amounts.items()]


class _Plan:
    """Sequences so far as runs of equal ones, found by the room they have left."""

    def __init__(self, room: int):
        self.room, self.rooms, self.runs = room, [], defaultdict(list)

    def add(self, times: int, lengths: tuple[int, ...]) -> None:
        left = self.room - sum(lengths)
        if not self.runs[left]:
            insort(self.rooms, left)
        self.runs[left].append((times, lengths))

    def fit(self, length: int, n: int) -> None:
        """Place ``n`` pieces where they leave the least room; open sequences for the rest."""
        while n:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = self.room // length
                if n >= each:
                    self.add(n // each, (length,) * each)
                if n % each:
                    self.add(1, (length,) * (n % each))
                return
            left = self.rooms[at]
            times, lengths = self.runs[left].pop()
            if not self.runs[left]:
                self.rooms.pop(at)
            each = min(left // length, max(1, n // times))
            used = min(times, n // each)
            if used < times:
                self.add(times - used, lengths)
            self.add(used, lengths + (length,) * each)
            n -= used * each


def plan(counts: dict[int, int], room: int) -> list[Run]:
    """Runs (times, lengths) of sequences that hold ``counts`` pieces of each length exactly."""
    left, result = {s: n for s, n in counts.items() if n and s < room}, _Plan(room)
    open_lengths = sorted(left)
    if counts.get(room):
        result.add(counts[room], (room,))
    long = sorted((s for s in left if s > SHORT * room), reverse=True)
    if long:
        n = np.array([left[s] for s in long])
        # Groups of about as many pieces each, from the longest; a group counts as its longest length.
        group = np.minimum((np.cumsum(n) - n) * GROUPS // n.sum(), GROUPS - 1)
        group = np.unique(group, return_inverse=True)[1]
        members = [[s for s, g in zip(long, group) if g == k] for k in range(group[-1] + 1)]
        unit = max(1, room // 512)
        size = np.array([-(-m[0] // unit) for m in members])
        demand = np.array([float(sum(left[s] for s in m)) for m in members])
        for amount, pattern in fractional_cover(size, demand, room // unit):
            # The last piece of a pattern is chosen to fill the sequence, from all that is left.
            slots, times = np.repeat(np.arange(len(size)), pattern)[:-1], int(amount)
            while times:
                lengths: list[int] = []
                for g in slots:
                    free = next((s for s in members[g] if left[s] > lengths.count(s)), None)
                    if free is None:
                        break
                    lengths.append(free)
                if len(lengths) < len(slots):
                    break
                while (at := bisect_right(open_lengths, room - sum(lengths)) - 1) >= 0:
                    while at >= 0 and left[open_lengths[at]] <= lengths.count(open_lengths[at]):
                        at -= 1
                    if at < 0:
                        break
                    lengths.append(open_lengths[at])
                if not lengths:
                    break
                many = min([times, *(left[s] // lengths.count(s) for s in set(lengths))])
                result.add(many, tuple(lengths))
                for s in set(lengths):
                    left[s] -= many * lengths.count(s)
                    if not left[s]:
                        open_lengths.remove(s)
                times -= many
    for s in sorted(left, reverse=True):
        if left[s]:
            result.fit(s, left[s])
    return [run for runs in result.runs.values() for run in runs]


def places(runs: list[Run]) -> dict[str, np.ndarray]:
    """For each length, in which sequences and where its pieces stand, by rank from ``first``."""
    rows, seen, sequence = [], defaultdict(int), 0
    for times, lengths in runs:
        offset = 0
        for s in lengths:
            rows.append((s, seen[s], sequence, offset))
            seen[s] += times
            offset += s
        sequence += times
    table = np.array(rows or [(0, 0, 0, 0)], np.int64)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "sequence", "offset"), table.T))


def _cut(tokenizer: str, end_id: int, room: int):
    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, False).encode_column, np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            rows = []
            # The encoder comes first: it frees its memory when it is asked for one text more than there are.
            for ids, doc in zip(encode(batch.column(1)), batch.column(0).to_pylist()):
                ids += end
                for i in range(0, len(ids), 4 * room):
                    piece = ids[i : i + 4 * room]
                    rows.append((doc, i // (4 * room), i // 4, len(piece) // 4, zlib.crc32(piece)))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def pack(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``room`` tokens; only longer ones are cut.

    ``tokenizer`` is the path of a vocabulary whose words are split at white space. Each document
    ends with ``end_id``; a null text counts as empty. Returns one row per piece: doc_id, piece,
    start (in the document), length, ids_crc32, sequence_id, offset (in the sequence). Repeated
    rows are documents of their own; an empty table gives no rows.
    """
    pieces = stored(docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        _cut(tokenizer, end_id, room), "doc_id long, piece long, start long, length long, ids_crc32 long"), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``room`` rows
    table = pieces.sparkSession.sparkContext.broadcast(places(plan(counts, room)))
    # Rank within a length, part by part, so that a frequent length never meets in one task.
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1024)))
    before = (parted.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = parted.withColumn("nth", nth).join(before, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = table.value
        key = t["length"] * 2**48 + t["first"]
        for batch in batches:
            rank = batch.column(5).to_numpy() + batch.column(6).to_numpy()
            at = np.searchsorted(key, batch.column(3).to_numpy() * 2**48 + rank, "right") - 1
            yield pa.record_batch([*batch.columns[:5], pa.array(t["sequence"][at] + rank - t["first"][at]), pa.array(t["offset"][at])],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (ranked.select(*columns, F.col("nth").cast("long"), F.col("before").cast("long"))
            .mapInArrow(place, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"])))
