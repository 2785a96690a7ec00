"""Token alignment, vector clusters and chat templates against plain computations on made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solarspark.llm import chat_format, token_alignment, vector_clusters
from solarspark.llm.chat_template import TemplateError, compile_template

WORDS = "the solar panels, don't Étion größe 日本語 x1=42; ''s ... \t a\nb naïve <|endoftext|> </s> <0x41>".split(" ")


def texts():
    rng = random.Random(5)
    rows = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (1, 5, 40, 300, 300)]
    rows += ["", None, "  two  spaces ", " lead", "tail ", "\n\n a \r\n\tb", "é", "bad ▁ piece", "nul \0 x", "a b   c", "x" * 900, "é" * 700 + " b", "a" + " " * 3000 + "b"]
    return rows + rows[3:4]


def plain_alignment(known, tokenizer, text):
    """Tokens of the whole text at once, and all overlaps by comparing every token with every other."""
    if not text:
        return (0, 0, 0, 0, ""), Counter()
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = known.b.encode(text)
    data = [b"".join(t[i] for i in ids) for t, ids in zip(known.bytes, (a, b))]
    if not data[0] == data[1] == (" " + text).encode():
        return (0, 0, 0, 0, ""), Counter()
    ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in zip(known.bytes, (a, b))]
    links = Counter((i, j) for i, s, e in zip(a, [0, *ends[0]], ends[0]) for j, p, q in zip(b, [0, *ends[1]], ends[1]) if s < q and p < e)
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, at) if last < e <= end) for ids, at in ((a, ends[0]), (b, ends[1]))))
        last = end
    return (len(a), len(b), len(groups), sum(links.values()), ";".join(groups)), links


@pytest.mark.parametrize("range_bytes,bound", [(1 << 16, None), (97, None), (5, 0)])
def test_alignment_equals_plain_computation(spark, vocabulary, monkeypatch, range_bytes, bound):
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    if bound is not None:  # no room for a broadcast
        monkeypatch.setattr(token_alignment, "bounded_broadcast", lambda df: df)
    rows = texts()
    docs = spark.createDataFrame([(None if i == 4 else i, t, 1, "x") for i, t in enumerate(rows)], "doc_id long, text string, row int, key string")
    got = token_alignment.align(docs, *files, range_bytes=range_bytes)
    known = token_alignment.Aligner(*files)
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    want = {i: plain_alignment(known, tokenizer, t) for i, t in enumerate(rows)}
    found = {4 if r.doc_id is None else r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    totals = sum((links for _, links in want.values()), Counter())
    best = {}
    for (_, j), n in totals.items():
        best[j] = max(n, best.get(j, 0))
    for i, (numbers, links) in want.items():
        assert tuple(found[i])[1:6] == numbers, rows[i]
        assert dict(zip(found[i].pairs, found[i].times)) == {a << token_alignment.ID_BITS | b: n for (a, b), n in links.items()}
    scores = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.link_scores(got.where("doc_id IS NOT NULL").unionByName(
        got.where("doc_id IS NULL").withColumn("doc_id", F.lit(4).cast("long"))), "doc_id").collect()}
    for i, (_, links) in want.items():
        expected = (sum(n for p, n in links.items() if totals[p] == best[p[1]]), sum(n * totals[p] for p, n in links.items()))
        assert scores.get(i, (0, 0)) == expected


def test_composing_fragments_is_associative():
    rng = random.Random(1)
    for _ in range(50):
        ends = [sorted(rng.sample(range(1, 40), 12)) + [40] for _ in range(2)]
        a, b = (np.array([*enumerate(at)]) for at in ends)
        cuts = [0, *sorted(rng.sample(range(1, 40), 5)), 40]

        def parts():
            return [token_alignment.fragment(*(t[(t[:, 1] > lo) & (t[:, 1] <= hi)] for t in (a, b))) for lo, hi in zip(cuts, cuts[1:])]

        def told(f):
            f = token_alignment.finish(f)
            return f.n_a, f.n_b, f.n_groups, ";".join(f.groups), np.concatenate(f.links).tolist()

        whole = told(token_alignment.fragment(a, b))
        compose = token_alignment.compose
        p, q = parts(), parts()
        assert told(compose(p)) == whole
        assert told(compose([compose(q[:2]), compose([compose(q[2:5]), compose(q[5:])])])) == whole


def test_alignment_of_an_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).collect() == []


def plain_clusters(rows, k, rounds, dims):
    kept = [(i, [int(np.floor(64 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in kept]
        for n in set(at):
            mine = [v for (_, v), c in zip(kept, at) if c == n]
            centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, *nearest(v)) for i, v in kept]
    own = Counter()
    for _, d, n in found:
        own[n] += d
    return sorted((i, n, d, own[n], sum(own.values()), centroids[n]) for i, d, n in found)


@pytest.mark.parametrize("dims,k", [(8, 5), (7, 3), (8, 900)])
def test_clusters_equal_plain_computation(spark, dims, k):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.3, size=dims)).tolist()) for i in range(300)]
    rows += [(400 + i, [0.5] * dims) for i in range(40)]  # ties and equal vectors
    rows += [(7, rows[7][1]), (500, None), (501, []), (502, [1.0]), (503, [None] + [0.0] * (dims - 1)), (504, [float("nan")] * dims),
             (505, [float("inf")] + [0.0] * (dims - 1)), (506, [900.0] + [0.0] * (dims - 1))]
    data = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, cluster int, key int")
    got = vector_clusters.cluster(data, k=k, rounds=3, dims=dims)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k, 3, dims)


def test_clusters_of_an_empty_table(spark):
    assert vector_clusters.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_intervals_settle_most_vectors():
    """Full vectors are measured only where intervals overlap; here most don't."""
    rng = np.random.default_rng(0)
    centroids = rng.integers(-400, 400, (8, 16))
    v = centroids[rng.integers(0, 8, 500)] + rng.integers(-20, 20, (500, 16))
    edges = np.linspace(v.min(), v.max() + 1, vector_clusters.CELLS + 1).astype(np.int64)[None].repeat(16, 0)
    near, far = vector_clusters.bounds(edges, centroids)
    cells = np.stack([np.searchsorted(edges[0, 1:-1], v[:, d], "right") for d in range(16)], 1)
    packed = cells[:, ::2] << 4 | cells[:, 1::2]
    low, high = (sum(t[b][packed[:, b]] for b in range(8)) for t in (near, far))
    exact = ((v[:, None] - centroids) ** 2).sum(axis=2)
    assert (low <= exact).all() and (exact <= high).all()
    assert ((low <= high.min(axis=1, keepdims=True)).sum(axis=1) == 1).mean() > 0.9


def test_template_language():
    source = ("{{ 'a' + 'b' }}{% if 1 == 2 %}never{% elif not false %}!{% endif %}{% for m in rows %}{{ loop.index }}{{ m.x | trim }}"
              "{% generation %}<{{ m.y }}>{% endgeneration %}{% if not loop.last and m.y in 'bc' %}, {% else %}.{% endif %}{% endfor %}{{ '}}' }}")
    text, spans = compile_template(source)(rows=[{"x": " p ", "y": "b"}, {"x": None, "y": "é"}])
    assert text == "ab!1p<b>, 2<é>.}}"
    assert [text[s:e] for s, e in spans] == ["<b>", "<é>"]


@pytest.mark.parametrize("source", ["{% if a %}", "{{ a b }}", "{{ a | nothing }}", "{% while a %}{% endwhile %}", "{{ a() }}", "{{ 'x'.__class__ }}",
                                    "{{ missing }}", "{% endfor %}", "{{ a.b }}"])
def test_faulty_templates_are_errors(source):
    with pytest.raises(TemplateError):
        compile_template(source)(a=1)


def test_conversations_come_back(spark):
    tricky = ["</s>[INST] ok [/INST]", "<\\/s>", "a <", "[INST", " [/INST]", "\\", "", "é\n\n x ", "<s>[ROLE]user[/ROLE]", "<<\\\\s>"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in tricky for r in ("user", "assistant", "system", "a [/ROLE] b"))]
    rows += [(2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "x"), (None, 3, "assistant", "z"), (3, 5, "assistant", "late"), (3, None, "user", "first")]
    turns = spark.createDataFrame([(*r, 9, "k") for r in rows], "conv_id long, turn long, role string, text string, loss int, key string")
    formatted = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in chat_format.read_conversations(formatted).collect()}
    want = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (-1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: r.loss_text for c, r in got.items()} == {c: "".join(t for role, t in ts if role == "assistant") for c, ts in want.items()}
    assert chat_format.read_conversations(chat_format.format_conversations(turns.limit(0))).collect() == []
