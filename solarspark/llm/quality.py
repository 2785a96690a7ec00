"""Document quality by attention-based multiple-instance learning.

Labels belong to documents, but what makes a text bad may stand in one passage. Every passage is
encoded, gated attention learns from document labels how much each counts, and the weighted mean of
the encodings gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarspark.llm.text import buffer_of, hash_spans, leaves_no_memory, slices, word_spans
from solarspark.operators.dimensions import bounded_broadcast

#: Words in a passage.
PASSAGE = 64
#: Labelled documents that a model is fitted on at most, drawn by a hash of their ids.
SAMPLE = 8000
HIDDEN = 24

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "|", "#$%&*+=<>@^~/\\_", "'\"()[]{}-")
KIND = np.zeros(256, np.int64)
for _i, _chars in enumerate(_CLASSES, 1):
    KIND[[ord(c) for c in _chars]] = _i
KIND[128:] = len(_CLASSES) + 1
N_KINDS = len(_CLASSES) + 2
N_FEATURES = N_KINDS**2 + 7


def passages(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, features) of every passage, in order; a text without words has one empty passage.

    Features say which kinds of characters follow each other, how long words are, and how much
    of the passage and of its text repeats.
    """
    data_all, offsets = buffer_of(column)
    for a, b in slices(offsets, 1 << 21):
        data, cuts = data_all[offsets[a] : offsets[b]], offsets[a:b] - offsets[a]
        w0, w1 = word_spans(data, cuts)
        doc = np.searchsorted(cuts, w0, "right") - 1
        n_words = np.bincount(doc, minlength=b - a)
        n_parts = np.maximum(1, -(-n_words // PASSAGE))
        first = np.cumsum(n_parts) - n_parts
        part = first[doc] + (np.arange(len(doc)) - (np.cumsum(n_words) - n_words)[doc]) // PASSAGE
        owner, n = np.repeat(np.arange(b - a), n_parts), int(n_parts.sum())
        out = np.zeros((n, N_FEATURES), np.float32)
        if len(w0):
            words, size = hash_spans(data, w0, w1), np.bincount(part, minlength=n)
            full = np.maximum(size, 1)
            edge = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            length = np.diff(np.append(w0[edge], len(data)))
            where = np.repeat(part[edge], length)[: len(data) - w0[0]]
            kinds = KIND[data[w0[0] :]]
            pairs = np.bincount(where[:-1] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:], minlength=n * N_KINDS**2).reshape(n, -1)
            out[:, : N_KINDS**2] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
            extra = out[:, N_KINDS**2 :]
            extra[:, 0] = np.log1p(np.bincount(part, w1 - w0, n) / full)
            for step in (1, 2):
                again = (words[step:] == words[:-step]) & (part[step:] == part[:-step])
                extra[:, step] = np.bincount(part[step:][again], minlength=n) / full
            for place, unit, count in ((3, part, n), (4, doc, b - a)):
                keys = np.sort((unit.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
                new = np.bincount((keys[np.concatenate([[True], keys[1:] != keys[:-1]])] >> np.uint64(40)).astype(np.int64), minlength=count)
                share = new / np.maximum(np.bincount(unit, minlength=count), 1)
                extra[:, place] = share if place == 3 else share[owner]
            extra[:, 5] = np.log1p(n_words[owner]) / 8
            extra[:, 6] = size / PASSAGE
        yield owner + a, out


class Attention:
    """Gated-attention model over bags of passages; ``bag`` gives the ascending bag of each row."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, rng: np.random.Generator):
        self.mean, self.scale = mean, scale
        d, h = len(mean), HIDDEN
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        #: encoder, its bias, attention and its gate, attention weights, output and its bias
        self.p = [draw(d, h), np.zeros(h), draw(h, h), draw(h, h), draw(h), draw(h), np.zeros(1)]

    def _forward(self, x: np.ndarray, bag: np.ndarray):
        w, b, v, u, a, c, c0 = self.p
        start = np.flatnonzero(np.concatenate([[True], bag[1:] != bag[:-1]]))
        each = np.cumsum(np.concatenate([[0], (bag[1:] != bag[:-1]).astype(np.int64)]))
        h = np.maximum(x @ w + b, 0)
        t, s = np.tanh(h @ v), 1 / (1 + np.exp(-np.clip(h @ u, -30, 30)))
        e = (t * s) @ a
        e = np.exp(e - np.maximum.reduceat(e, start)[each])
        weight = e / np.add.reduceat(e, start)[each]
        z = np.add.reduceat(weight[:, None] * h, start)
        return start, each, h, t, s, weight, z, 1 / (1 + np.exp(-np.clip(z @ c + c0, -30, 30)))

    def score(self, x: np.ndarray, bag: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag."""
        return self._forward((x - self.mean) / self.scale, bag)[-1]

    def gradients(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w, b, v, u, a, c, c0 = self.p
        start, each, h, t, s, weight, z, p = self._forward(x, bag)
        out = (p - y) / len(y)
        dz = np.outer(out, c)[each]
        dw = (dz * h).sum(1)
        de = weight * (dw - np.add.reduceat(weight * dw, start)[each])
        dt, ds = np.outer(de, a) * s * (1 - t**2), np.outer(de, a) * t * s * (1 - s)
        dh = (weight[:, None] * dz + dt @ v.T + ds @ u.T) * (h > 0)
        return [x.T @ dh, dh.sum(0), h.T @ dt, h.T @ ds, (t * s).T @ de, z.T @ out, np.array([out.sum()])]


def fit(x: np.ndarray, bag: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 3e-3, decay: float = 1e-4) -> Attention:
    """Fit by Adam on shuffled batches of bags; ``y`` holds one label per bag."""
    rng = np.random.default_rng(3)
    model = Attention(x.mean(0), x.std(0) + 0.02, rng)
    x = ((x - model.mean) / model.scale).astype(np.float64)
    start = np.append(np.flatnonzero(np.concatenate([[True], bag[1:] != bag[:-1]])), len(bag))
    m, v, step = [np.zeros_like(p) for p in model.p], [np.zeros_like(p) for p in model.p], 0
    total = epochs * -(-len(y) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(y), batch):
            bags = order[i : i + batch]
            size = start[bags + 1] - start[bags]
            rows = np.repeat(start[bags] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            step += 1
            now = rate * (1 - step / (total + 1))
            for j, g in enumerate(model.gradients(x[rows], np.repeat(np.arange(len(bags)), size), y[bags])):
                m[j] += 0.1 * (g - m[j])
                v[j] += 0.001 * (g**2 - v[j])
                model.p[j] -= now * (m[j] / (1 - 0.9**step) / (np.sqrt(v[j] / (1 - 0.999**step)) + 1e-8) + decay * model.p[j])
    return model


@leaves_no_memory
def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, label = (batch.column(i).to_numpy() for i in (0, 1))
        for row, x in passages(batch.column(2)):
            yield pa.record_batch([pa.array(doc[row]), pa.array(label[row]), pa.array([r.tobytes() for r in x], pa.binary())], ["doc", "label", "x"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Attention | None:
    """Fit on at most ``sample`` labelled documents; None if no document has a label.

    A document with several labels counts by the largest.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("doc"))
             .agg(F.max(F.col(label).cast("double")).alias("label")).orderBy(F.xxhash64("doc"), "doc").limit(sample))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    got = texts.join(bounded_broadcast(known), "doc").select("doc", "label", "text").mapInArrow(_featurize, "doc long, label double, x binary").toArrow()
    if not got.num_rows:
        return None
    doc, y = got["doc"].to_numpy(), got["label"].to_numpy()
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float32).reshape(len(doc), -1)
    order = np.argsort(doc, kind="stable")
    x, doc, y = x[order], doc[order], y[order]
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    return fit(x, np.cumsum(first) - 1, y[first])


def score(docs: DataFrame, model: Attention | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) of every row's whole text.

    Null and empty texts are scored as one empty passage. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @leaves_no_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = np.full(batch.num_rows, 0.5)
            if shared.value is not None:
                for row, x in passages(batch.column(1)):
                    result[row[0] : row[-1] + 1] = shared.value.score(x, row)
            yield pa.record_batch([batch.column(0), pa.array(result)], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, score double")
