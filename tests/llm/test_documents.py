"""Document operators against brute force, over small texts made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, license_texts, licenses, mixing, ngram_join, substrings, toxicity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, source string, _key string, `_times` int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n):
    return " ".join(rng.choice("aeiou") + rng.choice("bcdfgklmnprst") * rng.randint(1, 2) + rng.choice(["o", "é", "ish"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(12)]
    near = []
    for b in base[:6]:
        for step in (40, 60, 118):
            w = b.split()
            w[step] = "changed"
            near.append(" ".join(w))
    passage = prose(rng, 55)
    carriers = [prose(rng, 30) + " " + passage + " " + prose(rng, 30) for _ in range(4)]
    odd = [None, "", " \t ", "one", "one two", "One, two!", "x" * 5000, prose(rng, 9000), "\n".join(["again and again it goes"] * 9)]
    return base + near + [base[0]] * 5 + [base[1].replace(" ", "\n ", 3)] + carriers + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_exact_duplicates(docs, texts):
    want = {}
    for i, t in enumerate(texts):
        want.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for counters in (2, 1024):  # with few counters only the largest group is frequent
        got = by_id(exact_dedup.exact_duplicates(docs, counters=counters))
        for text, ids in want.items():
            for i in ids:
                digest = hashlib.sha256(text.encode()).hexdigest()
                assert tuple(got[i])[1:] == (min(ids), len(ids), i == min(ids), digest)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(want)


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links, label = Counter(), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links.update((i, j))
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = by_id(ngram_join.near_duplicates(docs))
    assert {i: (r["class_id"], r["links"]) for i, r in got.items()} == {i: (label[i], links[i]) for i in range(len(texts))}
    left = ngram_join.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(set(label))


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET", 8)
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rng = random.Random(1)
    start = prose(rng, 300).split()
    rows = []
    for i in range(60):  # one class of texts that each differ in one place
        w = list(start)
        w[rng.randrange(300)] = f"own{i}"
        rows.append((i, " ".join(w)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["class_id"], r["class_size"], r["links"]) for r in got} == {(0, 60, 59)}


def test_pairs_stay_together_through_all_levels_as_often_as_promised():
    rng = np.random.default_rng(4)
    runs, pairs, found = ngram_join.runs_for(ngram_join.RECALL), 400, 0
    for _ in range(pairs):
        members = rng.integers(0, 2**63, 1000).astype(np.uint64)
        (a, later_a), (b, later_b) = (ngram_join._picks(np.sort(m), runs, ngram_join.RATE) for m in (members[:900], members[100:]))
        shared = {p & 63 for p in set(a) & set(b)}  # similarity 0.8
        found += sum(all(set(later_a[r + k]) & set(later_b[r + k]) for k in (0, runs)) for r in shared)
    missed = (1 - found / (pairs * runs)) ** runs
    assert missed < 2 * (1 - ngram_join.RECALL)


def test_rows_that_share_a_key_are_told_apart_by_their_texts(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 60) for _ in range(3))
    near = a + " more"
    rows = [(1, a), (2, b), (5, a), (5, c), (7, near), (None, b), (None, c + " end"), (2, b)]
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    left = exact_dedup.drop_exact_duplicates(df).collect()
    assert Counter(map(tuple, left)) == Counter(set(rows) - {(5, a), (None, b)})  # one of the two equal rows stays
    found = {(r["doc_id"], r["class_id"], r["links"]) for r in ngram_join.near_duplicates(df).collect()}
    assert {(1, 1, 2), (5, 1, 2), (7, 1, 2), (2, 2, 2), (5, 5, 1), (None, 5, 1)} <= found
    kept = Counter(tuple(r) for r in ngram_join.drop_near_duplicates(df).collect())
    assert kept == Counter([(1, a), (2, b), (5, c)])


def test_near_copies_without_keys_or_with_a_shared_one_are_linked(spark):
    rng = random.Random(12)
    a, b = prose(rng, 80), prose(rng, 80)
    rows = [(None, a), (None, a + " one"), (None, a + " two"), (None, a), (9, b), (9, b + " end"), (9, "apart"), (None, ""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    for parts in (1, 4):
        found = Counter(tuple(r) for r in ngram_join.near_duplicates(df.repartition(parts)).collect())
        assert found == Counter({(None, None, 4, 3): 4, (9, 9, 2, 1): 2, (9, 9, 1, 0): 1, (None, None, 1, 0): 2})
        kept = [tuple(r) for r in ngram_join.drop_near_duplicates(df.repartition(parts)).collect()]
        assert len(kept) == 5 and {(9, "apart"), (None, ""), (None, None)} < set(kept)
        assert sum(t in (a, a + " one", a + " two") for _, t in kept) == sum(t in (b, b + " end") for _, t in kept) == 1


def test_mixes_of_rows_that_share_a_key_agree_between_runs(spark):
    rng = random.Random(6)
    rows = [(rng.choice([1, 2, None]), "word " * rng.randint(0, 30), rng.choice("abc")) for _ in range(200)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    first, *others = [Counter(tuple(r) for r in mixing.mixed_sizes(df.repartition(n)).collect()) for n in (1, 3, 8)]
    assert all(first == other for other in others) and sum(first.values()) == 200


def test_repeated_rows_and_null_keys_pass_through_the_stages_once(spark):
    rows = [(1, "one two three", "a")] * 4 + [(None, "four five six", "a"), (None, "seven eight nine", None), (2, "one two  three", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("_key", F.lit("kept"))
    unique = exact_dedup.drop_exact_duplicates(docs)
    assert unique.columns == docs.columns
    want = [(1, "one two three"), (None, "four five six"), (None, "seven eight nine")]
    assert Counter((r["doc_id"], r["text"]) for r in unique.collect()) == Counter(want)
    assert ngram_join.drop_near_duplicates(unique).count() == 3
    # Every source may be taken whole once at least, so repeated rows stay as many as they are.
    mixed = mixing.mixed_documents(docs.where("source = 'a'"))
    assert Counter((r["doc_id"], r["text"]) for r in mixed.collect()) == Counter({want[0]: 4, want[1]: 1})


def test_licences_in_a_very_long_text(spark):
    df = spark.createDataFrame([(1, "some words mit license " * 50_000)], "doc_id int, text string")
    (row,) = licenses.license_scan(df).collect()
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (200_000, 50_000, 2, 199_998)


def test_licence_phrases_match_brute_force(spark):
    texts = ["Released under the MIT License.", "MIT\nlicense mit-LICENSE", "mit the license", None, "", "general public license general public license",
             "permission is hereby granted, free of charge, to any lucky person obtaining a copy of this software", "apache license " * 700]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(1, texts[1])], "doc_id int, text string")
    rows = licenses.license_scan(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        w = words(texts[r["doc_id"]])
        starts = [(k, label) for phrase, label in licenses.PHRASES for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in starts]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(w), len(places), min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in starts})) and 0 <= r["score"] <= 1
    # One word was added to this notice; its diagonals are neighbours and count together.
    assert next(r["labels"] for r in rows if r["doc_id"] == 6) == "mit"


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


def test_licence_versions_are_told_apart(spark):
    bsd_3 = license_texts.BSD_CONDITIONS + license_texts.BSD_NAMES.replace("the copyright holder", "Some Made Up Company") + license_texts.BSD_DISCLAIMER
    cases = {
        GNU_NOTICE.format("General", "2"): "gpl,gpl-2.0",
        GNU_NOTICE.format("General", "3"): "gpl,gpl-3.0",
        GNU_NOTICE.format("Lesser General", "2.1"): "gpl,lgpl,lgpl-2.1",
        GNU_NOTICE.format("Lesser General", "3"): "gpl,lgpl,lgpl-3.0",
        GNU_NOTICE.format("Affero General", "3"): "agpl,agpl-3.0,gpl",
        "This work is licensed under the GNU General Public License version 3.": "gpl,gpl-3.0",
        "GNU General Public License, version 2": "gpl,gpl-2.0",
        "GNU General Public License v3": "gpl,gpl-3.0",
        "version 3 of the GNU Lesser General Public License": "gpl,lgpl,lgpl-3.0",
        "GNU General Public License version 4": "gpl",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1": "apache",
        "Copyright 2020 A. Person " + license_texts.MIT: "mit",
        license_texts.MIT.replace("Software", "Program").replace("SOFTWARE", "PROGRAM"): "mit",
        license_texts.ISC: "isc",
        license_texts.BSD_CONDITIONS + license_texts.BSD_DISCLAIMER: "bsd,bsd-2-clause",
        bsd_3: "bsd,bsd-3-clause",
        "The warranties of merchantability and the terms of the license are for any person.": "",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.license_scan(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_licence_span_covers_the_whole_text(spark):
    before, after = "some words before ", " and after"
    df = spark.createDataFrame([(1, before + license_texts.MIT + after)], "doc_id int, text string")
    spans = [(r["first_word"], r["last_word"], r["coverage"]) for r in licenses.license_spans(df).where("label = 'mit'").collect()]
    assert (3, 2 + len(words(license_texts.MIT)), 1.0) in spans


def test_mix_meets_its_targets(docs, texts):
    got = by_id(mixing.mixed_sizes(docs))
    sizes = [len((t or "").split()) for t in texts]
    assert [got[i]["size"] for i in range(len(texts))] == sizes
    total, taken, target = sum(sizes), Counter(), {}
    for r in got.values():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(total)
    assert all(taken[s] == int(target[s] + 1e-6) for s in target)
    assert got == by_id(mixing.mixed_sizes(docs.repartition(5)))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_water_filling_clamps_and_shares_again(spark):
    rows = [("a", 10, 5.0), ("b", 1000, 1.0), ("c", 100, 4.0), ("d", 50, 0.0)]
    df = mixing.water_filled_targets(spark.createDataFrame(rows, "source string, source_size bigint, weight double"))
    got = {r["source"]: r["target"] for r in df.collect()}
    assert got == {"a": 30.0, "b": pytest.approx(830.0), "c": 300.0, "d": 0.0}


def test_shared_passage_is_cut_from_all_but_the_first(docs, texts):
    got = by_id(substrings.without_repeats(docs))
    for i, r in got.items():
        left, done = "", 0
        for a, b in r["removed"]:
            left, done = left + texts[i][done:a], b
        assert r["text"] == (None if texts[i] is None else left + texts[i][done:])
    carriers = [i for i, t in enumerate(texts) if t and 110 < len(t.split()) < 118]
    assert len(carriers) == 4 and not got[carriers[0]]["removed"]
    passage = " ".join(texts[carriers[0]].split()[30:85])
    for i in carriers[1:]:
        at = texts[i].index(passage)
        (a, b), = got[i]["removed"]
        assert at <= a < b <= at + len(passage) and len(texts[i][a:b].split()) >= 25
    # Copies of a whole text lose all of it; texts that share nothing lose nothing.
    assert not got[30]["text"].strip() and not got[7]["removed"]


def test_short_repeated_lines_go_but_stock_phrases_inside_lines_stay(spark):
    rng = random.Random(11)
    short, middle = "Read our terms of use", prose(rng, 18)  # the second is cut into units of its own
    own = [prose(rng, 40) for _ in range(4)]
    texts = [f"{own[0]}\n{short}\n{middle}\n", f"{short}\n{own[1]}\n{middle}\n{short}", f"{own[2]} {middle} {own[3]}", f"{middle}\n{own[0][:30]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {i: r["text"] for i, r in by_id(substrings.without_repeats(df)).items()}
    assert got == {0: texts[0], 1: f"\n{own[1]}\n", 2: texts[2], 3: f"\n{own[0][:30]}"}


def test_exactly_the_lines_that_stood_before_go(spark):
    rng = random.Random(21)
    stock = [prose(rng, n) for n in (1, 2, 3, 5, 9, 14, 20, 24)]
    texts = []
    for _ in range(60):
        lines = [rng.choice(stock) if rng.random() < 0.5 else prose(rng, rng.randint(1, 20)) for _ in range(6)]
        lines[rng.randrange(6)] += " " + " ".join(rng.choice(stock).split()[:4])  # part of a longer line, not a line
        texts.append("\n".join(lines))
    seen, want = set(), []
    for text in texts:
        left = []
        for line in text.split("\n"):
            left.append("" if tuple(words(line)) in seen else line)
            seen.add(tuple(words(line)))
        want.append(left)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    # With no run long enough, only whole lines go.
    got = by_id(substrings.without_repeats(df, min_words=10_000))
    # Neighbouring lines go together with the line break between them.
    assert ["".join(got[i]["text"].split("\n")) for i in range(60)] == ["".join(left) for left in want]


def test_exceptions_are_matched_in_time_linear_in_the_text():
    def seconds(n):
        text, began = "trash can idiot " * n, time.perf_counter()
        assert toxicity.hit_weight(text) == 2.0 * n
        return time.perf_counter() - began

    seconds(100)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_toxicity_folds_look_alikes_and_knows_exceptions():
    weight = toxicity.hit_weight
    assert weight("You IDIOT!") == weight("you 1d10t") == weight("you іdіоt") == weight("idiots") > 0
    assert weight("an idiotic plan") == weight("put it in the trash can") == weight("") == 0
    assert weight("trash can, trash") == weight("trash")
    assert weight("veknor velma", {"vek*": 2.0}) == 2.0
    assert toxicity.density("idiot " + "word " * 5000) < toxicity.density("idiot word")


def test_toxicity_learns_terms_and_holds_out(spark):
    # Labelled chat lines made up for the test; "zark..." stands for an insult of no known language.
    rng = random.Random(3)
    rows = [(i, prose(rng, 20) + (f" zark{rng.choice('aeiou')}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)], "doc_id int, text string, toxic int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    scored = toxicity.toxicity(df.where("doc_id % 2 = 1 OR doc_id >= 900"), model=model).collect()
    assert len(scored) == 302
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)
