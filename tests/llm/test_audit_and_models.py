"""Filter overlaps, hard negatives and the quality network, over small rows made up for the tests."""

import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import filter_audit, hard_negatives, quality_net


def word(rng):
    return "".join(rng.choice("aeiou") + rng.choice("bcdfglmnprst") for _ in range(rng.randint(1, 4)))


def audit_by_hand(rows, labels):
    fails = []
    for i, text, part in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        own = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in rows),
        }
        fails.append((part or "", {k for k, v in own.items() if v}, (1, None) in labels.get(i, ()), (None, 1) in labels.get(i, ())))
    out = {}
    for part in {f[0] for f in fails}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                redundant = sum(name in f[1] for f in everyone) - len(gone)
                unique = sum(f[1] == {name} for f in everyone)
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_matches_a_walk_through_every_order(spark):
    rng = random.Random(3)
    texts = [" ".join(word(rng) for _ in range(n)) for n in (250, 260, 199, 200, 3)]
    texts += [" ".join(["again"] * 150 + texts[0].split()), texts[0].upper(), texts[1] + " #", None, "", " \t\n", "É" * 40, "A | b", texts[3] + " "]
    rows = [(i, texts[rng.randrange(len(texts))], rng.choice(["en", "fr", None, ""])) for i in range(90)]
    rows += [(i, texts[0], "en") for i in range(100, 160)]  # a hot text
    rows += [(None, texts[0], "en"), (None, "alone", None), rows[3], rows[3], (rows[5][0], texts[1], "fr")]
    rng.shuffle(rows)
    quality, toxic = [(i, 1, None) for i in range(0, 160, 2)], [(i, None, 1) for i in range(0, 160, 3)]
    labels = {i: {(q, t) for j, q, t in quality + toxic if j == i} for i in range(160)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumns({"hash": F.lit("x"), "failed": F.lit(7)})
    marks = spark.createDataFrame(quality + toxic + [(None, 1, 1), (4, 1, 0)], "doc_id bigint, quality int, toxic int")
    got = filter_audit.filter_audit(docs.repartition(5), marks).collect()
    want = audit_by_hand(rows, labels)
    assert len(got) == len(want) == 600 * 3
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in got} == want
    assert filter_audit.filter_audit(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("size, dim", [(3, 5), (300, 64), (2**20, 7), (2**29, 4)])
def test_packed_products_are_exact(size, dim):
    rng = np.random.default_rng(size)
    for low in (-size, 0, size // 2):
        a, c = rng.integers(low, size, (17, dim)), rng.integers(-size, max(1, low), (23, dim))
        want = a.astype(object) @ c.astype(object).T
        assert (hard_negatives.packed_products(a, c) == want).all()
        assert (hard_negatives.packed_products(a, c[:1]) == want[:, :1]).all()


def negatives_by_hand(rows, anchors):
    usable = {}
    for i, v, label in sorted((r for r in rows if None not in (r[0], r[1], r[2])), key=lambda r: (r[0], r[2], r[1] if all(x is not None for x in r[1]) else [])):
        if v and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, ([math.floor(256 * x) for x in v], label))
    out = set()
    for a in anchors & set(usable):
        scored = sorted((-sum(x * y for x, y in zip(usable[a][0], v)), i) for i, (v, _) in usable.items() if i != a and len(v) == len(usable[a][0]))
        for p, positive in [(-s, i) for s, i in scored if usable[i][1] == usable[a][1]][:5]:
            near = [(-s, i) for s, i in scored if usable[i][1] != usable[a][1] and 50 * p <= -100 * s <= 95 * p]
            out |= {(a, positive, n, i, p, s) for n, (s, i) in enumerate(near[:3], 1)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    centre = rng.normal(0, 1, (3, 6))
    rows = [(i, np.float32((centre[i % 3] + centre[0] + rng.normal(0, 0.5, 6)) / 3).tolist(), int(rng.integers(0, 3))) for i in range(200)]
    rows += [(200 + i, rows[7][1], i % 3) for i in range(12)]  # ties
    rows += [(300, None, 1), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (302, [float("nan")] * 6, 1), (303, rows[0][1], None), (304, [], 1)]
    rows += [(305, [0.0] * 6, 1), (306, [1.0, 2.0], 1), (307, [1.0, 1.0], 1), (308, [0.6, 0.8], 2), (None, rows[0][1], 0), rows[10], rows[10]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("score", F.lit(1)).repartition(3)
    want = negatives_by_hand(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0 or r[0] in (305, 306, 307)})
    asked = (F.col("vec_id") % 10 == 0) | F.col("vec_id").isin(305, 306, 307)
    assert len(want) > 100
    for block in (hard_negatives.BLOCK_BYTES, 64 * 50):  # one tile, then many
        monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block)
        got = hard_negatives.hard_negatives(table, asked).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives.hard_negatives(table.limit(0), asked).count() == 0


def test_gradients_follow_the_loss():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in quality_net.initial_weights().items()}
    chunks = rng.integers(97, 110, (6, quality_net.CHUNK)).astype(np.uint8)
    chunks[0, 40:] = 0
    labels = np.array([1, 0, 1, 1, 0, 0.0])

    def loss():
        scores = np.clip(quality_net.score_texts(weights, [bytes(c).rstrip(b"\0") for c in chunks]), 1e-9, 1 - 1e-9)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    found = quality_net.gradients(weights, chunks, labels)
    for name, at in [("filters", (3, 5)), ("filters", (3, 40)), ("bias", (2,)), ("hidden", (4, 1)), ("hidden", (32, 3)), ("out", (5,)), ("bytes", (100, 2))]:
        old = weights[name][at]
        weights[name][at] = old + 1e-5
        up = loss()
        weights[name][at] = old - 1e-5
        slope = (up - loss()) / 2e-5
        weights[name][at] = old
        assert slope == pytest.approx(found[name][at], rel=1e-3, abs=1e-7)


def test_quality_is_learned_and_whole_texts_are_read(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [word(rng) for _ in range(rng.choice([8, 60, 400]))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + "%%" if bad else w for w in words), int(not bad)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, ""), (1001, None), (1002, "word " * 300_000)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(1, None), (None, 1), (7777, 0)], "doc_id int, quality int")
    model = quality_net.train(docs, labels)
    scored = quality_net.quality(docs.withColumn("score", F.lit("old")), model).collect()
    assert len(scored) == len(rows) + 4 and all(0 <= r["score"] <= 1 for r in scored)
    score = {r["doc_id"]: r["score"] for r in scored}
    assert score[None] == score[1000] == score[1001]
    right = sum((score[i] >= 0.5) == q for i, _, q in rows if i % 5 == 0)
    assert right >= 0.95 * len(rows) / 5
    # A passage far behind the start and a piece's border still counts.
    plain = " ".join(rows[1][1].split() * 3000)[: quality_net.PIECE_BYTES + 5000].encode()
    marked = plain[:-3000] + b" x%%" * 750
    assert np.diff(quality_net.score_texts(model.weights, [plain, marked]))[0] < 0
    assert quality_net.train(docs.limit(0), labels).score("text") is not None
