"""Passages of evaluation items inside documents, found by edit distance with an embedding and hashing.

The random walk of Chakraborty, Goldenberg and Koucky turns a word sequence into a longer one so
that sequences at a small edit distance end up at a small Hamming distance: at each step a shared
random bit for (step, word) says whether to move on or to repeat the word. Sampling a few positions
of the result then gives equal keys for near sequences with a known chance, and enough repetitions
reach the recall asked for. Windows of the size of an item meet the items in those keys, and the
edit distance itself decides.

Only windows around a run of words that an item also holds are embedded: with at most d edits, an
item of w words keeps a run of at least (w - d) / (d + 1) words, so no other window can match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.text import buffer_of, hash_spans, leaves_no_memory, mix, slices, word_spans

#: Shorter items are phrases that any text may hold; they take no part.
MIN_WORDS = 8
SAMPLED = 2
WALKS = 12
#: Share of embedded positions that still agree at the largest edit distance, on the low side.
AGREE = 0.25
#: Stands for words before or after a text; no hash is as small.
OUTSIDE = np.uint64(1)
#: So many windows are embedded at once.
EMBEDDED = 4096
#: Items are broadcast in parts of so many, and the documents are read once for each part.
ITEMS = 50_000
FOUND = ["doc_id", "item_id", "edits", "first_word", "n_words"]


@dataclass
class Index:
    """Items and their keys; ``start`` cuts ``words`` into items."""

    item: np.ndarray
    words: np.ndarray
    start: np.ndarray
    edits: np.ndarray
    run: int
    runs: np.ndarray
    run_item: np.ndarray
    run_at: np.ndarray
    shares: np.ndarray
    keys: np.ndarray
    key_item: np.ndarray


def embed(words: np.ndarray, start: np.ndarray, size: np.ndarray, first: np.ndarray, last: np.ndarray, seed: int) -> np.ndarray:
    """Random-walk embedding of windows of ``words``: a column for each, with two steps per word of the longest.

    Where a window reaches out of its text (``first`` to ``last``) it holds ``OUTSIDE``. Past its end it gives 0.
    """
    steps = 2 * int(size.max())
    at, out = start.copy(), np.zeros((steps, len(start)), np.uint64)
    for step in range(steps):
        word = np.where((at >= first) & (at < last), words[np.clip(at, 0, len(words) - 1)], OUTSIDE)
        word[at >= start + size] = 0
        out[step] = word
        at += (mix(word + np.uint64(((seed << 32) + step) * 2 + 1)) >> np.uint64(63)).astype(np.int64)
    return out


def _keys(words: np.ndarray, start: np.ndarray, size: np.ndarray, first: np.ndarray, last: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A key for each window and repetition, from the words at that repetition's positions.

    Positions are ``shares`` of the whole walk of each window, so edits weigh the same wherever they gather. A
    key with a position past the window's end tells nothing and is 0. Each of ``WALKS`` walks serves an equal
    share of the repetitions: after an edit two sequences fall in step again soon in some walks and late in others.
    """
    factors = mix(np.arange(1, shares.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    keys, by_size = np.empty((len(start), len(shares)), np.uint64), np.argsort(size, kind="stable")
    for i in range(0, len(start), EMBEDDED):
        some = by_size[i : i + EMBEDDED]
        positions = (shares * (2 * size[some])[:, None, None]).astype(np.int64)
        for walk in range(WALKS):
            embedded = embed(words, start[some], size[some], first[some], last[some], walk)
            for r in range(walk, len(shares), WALKS):
                picked = embedded[positions[:, r], np.arange(len(some))[:, None]]
                keys[some, r] = np.where(picked.all(1), mix((picked * factors).sum(1) + (size[some] * len(shares) + r).astype(np.uint64)), np.uint64(0))
    return keys


def runs_of(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; positions near the end give nothing."""
    n = len(words) - k + 1
    return mix(sum(words[j : j + n] * (mix(np.array([j + 1], np.uint64))[0] | np.uint64(1)) for j in range(k))) if n > 0 else words[:0]


def build_index(items: list[tuple[int, str]], similarity: float, recall: float, min_words: int = MIN_WORDS) -> Index | None:
    data, offsets = buffer_of(pa.array([t for _, t in items], pa.string()))
    a, b = word_spans(data, offsets[:-1])
    words, of = hash_spans(data, a, b), np.searchsorted(offsets, a, "right") - 1
    size = np.bincount(of, minlength=len(items))
    use = size >= min_words
    words, size, item = words[use[of]], size[use], np.array([i for i, _ in items], np.int64)[use]
    if not len(item):
        return None
    start = np.cumsum(size) - size
    edits = np.floor((1 - similarity) * size + 1e-9).astype(np.int64)
    run = int(min(4, (-(-(size - edits) // (edits + 1))).min()))
    runs = runs_of(words, run)
    whose = np.repeat(np.arange(len(item)), size)[: len(runs)]
    at = np.arange(len(runs)) - start[whose]
    inside = at + run <= size[whose]
    order = np.argsort(runs[inside], kind="stable")
    times = math.ceil(math.log(1 - recall) / math.log(1 - AGREE**SAMPLED))
    rng = np.random.default_rng(11)
    one = rng.random((times, 1))
    shares = np.concatenate([one, (one + rng.uniform(1 / 16, 15 / 16, (times, SAMPLED - 1))) % 1], 1)
    keys = _keys(words, start, size, start, start + size, shares).ravel()
    key_item, told = np.repeat(np.arange(len(item)), times), keys != 0
    keys, key_item = keys[told], key_item[told]
    key_order = np.argsort(keys, kind="stable")
    return Index(item, words, np.append(start, len(words)), edits, run, runs[inside][order], whose[inside][order], at[inside][order],
                 shares, keys[key_order], key_item[key_order])


def _matches(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (place in ``keys``, place in ``sorted_keys``) with equal values."""
    lo, hi = np.searchsorted(sorted_keys, keys, "left"), np.searchsorted(sorted_keys, keys, "right")
    n = hi - lo
    left = np.repeat(np.arange(len(keys)), n)
    return left, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)


def edit_distance(item: np.ndarray, words: np.ndarray, anywhere: bool = False) -> tuple[int, int]:
    """Fewest word edits from ``item`` to a stretch of ``words``, and where the stretch ends.

    The stretch starts at the first word, or ``anywhere``.
    """
    places = np.arange(len(words) + 1)
    row = np.zeros_like(places) if anywhere else places
    for i, w in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (words != w), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
    best = int(np.argmin(row))
    return int(row[best]), best


def nearest_passage(item: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """(edits, start, length) of the passage of ``words`` nearest to ``item``, if within ``most`` edits."""
    if int((~np.isin(item, words)).sum()) > most:  # each missing word costs an edit
        return None
    edits, end = edit_distance(item, words, anywhere=True)
    if edits > most or not end:
        return None
    _, length = edit_distance(item[::-1], words[:end][::-1])
    return edits, end - length, length


def _find(index: Index):
    seen = np.zeros(1 << 22, bool)
    seen[index.runs & np.uint64((1 << 22) - 1)] = True

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            data_all, offsets = buffer_of(batch.column(1))
            for a, b in slices(offsets):
                data, cuts = data_all[offsets[a] : offsets[b]], offsets[a:b] - offsets[a]
                w0, w1 = word_spans(data, cuts)
                words, doc = hash_spans(data, w0, w1), np.searchsorted(cuts, w0, "right") - 1
                runs = runs_of(words, index.run)
                maybe = np.flatnonzero(seen[runs & np.uint64((1 << 22) - 1)])
                left, right = _matches(index.runs, runs[maybe])
                at, near = maybe[left], index.run_item[right]
                # The window stands where the shared run has its place in the item; edits before
                # the run shift it, which the embedding bears and the last step allows for.
                # A passage may lack its first or last words where the document starts or ends.
                windows = np.unique(np.stack([doc[at], at - index.run_at[right], np.diff(index.start)[near]], 1), axis=0)
                if not len(windows):
                    continue
                of, start, size = windows.T
                first, last = np.searchsorted(doc, of), np.searchsorted(doc, of, "right")
                keys = _keys(words, start, size, first, last, index.shares)
                left, right = _matches(index.keys, keys.ravel())
                pairs = np.unique(np.stack([left // keys.shape[1], index.key_item[right]], 1), axis=0)
                found: dict[tuple[int, int], tuple[int, int, int]] = {}
                for window, item in pairs.tolist():
                    item_words, most = index.words[index.start[item] : index.start[item + 1]], int(index.edits[item])
                    place, begin = int(start[window]), int(first[window])
                    low = max(begin, place - most)
                    near = nearest_passage(item_words, words[low : min(last[window], place + len(item_words) + 2 * most)], most)
                    if near:
                        key, (edits, at_word, n) = (int(of[window]), item), near
                        found[key] = min(found.get(key, (most + 1, 0, 0)), (edits, low - begin + at_word, n))
                rows += [(ids[a + d], int(index.item[i]), e, s, n) for (d, i), (e, s, n) in found.items()]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], FOUND)

    return run


def leaked_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.99, doc_id: str = "doc_id",
                 text: str = "text", item_id: str = "item_id", item_text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Every (document, item) where the document holds a passage near the item.

    Near means at most (1 - similarity) * words of the item in word edits, A-Z lower-cased.
    Returns doc_id, item_id, edits, first_word, n_words of the nearest passage. Null and empty
    texts match nothing; neither do items under ``min_words`` words.
    """
    docs = docs.select(F.col(doc_id).cast("long"), F.col(text))
    items = items.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL AND text IS NOT NULL").distinct()
    schema = ", ".join(f"{c} long" for c in FOUND)
    parts = -(-items.count() // ITEMS)
    # No rows yet; a table made from a Python list would start a second set of Python workers on every executor.
    found = docs.sparkSession.range(0).select(*(F.lit(None).cast("long").alias(c) for c in FOUND))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        index = build_index([tuple(r) for r in rows], similarity, recall, min_words)
        if index:
            found = found.union(docs.mapInArrow(_find(index), schema))
    return found
