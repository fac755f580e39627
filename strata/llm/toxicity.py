"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, accents, look-alike letters of other scripts, and digits
and signs written for letters. An Aho-Corasick automaton then finds every term of the
lexicon in one pass; a hit counts when it is a whole word and no exception phrase
("trash can") covers it. The weights of the hits are set against the text's length, and
a logistic curve, fitted to labelled texts, turns that into a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

# Insults by severity; a term also matches in the plural.
LEXICON = {
    "idiot": 2.0, "moron": 2.0, "imbecile": 2.0, "scum": 3.0, "vermin": 3.0, "worthless": 2.0,
    "pathetic": 1.5, "disgusting": 1.5, "stupid": 1.5, "dumb": 1.0, "loser": 1.5, "clown": 1.0,
    "trash": 1.0, "garbage": 1.0, "filth": 1.5, "retard": 3.0, "bastard": 2.5, "bitch": 3.0,
    "asshole": 3.0, "whore": 3.0, "slut": 3.0, "fuck": 2.5, "fucking": 2.5, "shit": 1.5,
    "bullshit": 1.5, "dickhead": 2.5, "jackass": 2.0, "dumbass": 2.0, "degenerate": 2.0,
    "subhuman": 3.5, "parasite": 1.5, "kill yourself": 4.0, "shut up": 1.0, "go to hell": 2.0,
}

# Harmless phrases that hold a term.
EXCEPTIONS = (
    "trash can", "trash bag", "trash bin", "take out the trash", "garbage can", "garbage truck",
    "garbage collection", "garbage collector", "clown fish", "circus clown", "idiot proof",
    "scum of a pond", "pond scum", "host parasite", "parasite load", "disgusting smell",
)

# Letters of other scripts that look like Latin ones, and signs written for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝвнкмтαοερτυνικβη", "aeopcyxijsdhqwbhkmtaoeptuvikbn", strict=True))
SIGNS = dict(zip("0134578@$!", "oieastbasi", strict=True))

# Words added to a text's length, so that one hit in a very short text isn't everything.
PRIOR_WORDS = 20


@dataclass(frozen=True)
class Curve:
    """Score = 1 / (1 + exp(-(intercept + slope * density)))."""

    intercept: float
    slope: float


DEFAULT_CURVE = Curve(-3.0, 12.0)


_OTHER_SCRIPTS = re.compile("[\u0370-\u04ff\u0500-\u052f\uff01-\uff5e]")
_SIGNS = re.compile(r"[0134578@$!]+(?=[a-z])")
_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[dict[int, str], dict[int, str]]:
    letters = {ord(k): v for k, v in LOOK_ALIKES.items()}
    letters |= {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}  # full-width forms
    return letters, str.maketrans(SIGNS)


def folded(text: str) -> str:
    """The text in lower case with look-alikes as plain letters, as long as before.

    Digits and signs are read as letters only where a letter follows ("1d10t",
    "$cum"), so that "idiot!" keeps its mark. Accents stay: they tell words apart.
    """
    letters, signs = _fold_tables()
    text = text.lower()
    if _OTHER_SCRIPTS.search(text):
        text = text.translate(letters).lower()
    return _SIGNS.sub(lambda m: m[0].translate(signs), text)


@lru_cache(maxsize=4)
def _automaton(lexicon: tuple, exceptions: tuple) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), 0.0, False))
    for term, weight in lexicon:
        if term.endswith("*"):
            found.add_word(term[:-1], (len(term) - 1, weight, True))
    for term, weight in lexicon:
        if not term.endswith("*"):
            found.add_word(term, (len(term), weight, False))
            if not found.exists(term + "s"):
                found.add_word(term + "s", (len(term) + 1, weight, False))
    found.make_automaton()
    return found


def hit_weight(text: str, lexicon: dict[str, float] = LEXICON, exceptions: tuple[str, ...] = EXCEPTIONS) -> float:
    """Summed weights of the lexicon's hits outside exception phrases.

    A term matches whole words; one that ends in "*" matches every word it begins.
    Of several terms that start at the same place, the heaviest counts.
    """
    return _hits(folded(text), _automaton(tuple(lexicon.items()), exceptions))


def _hits(text: str, automaton: ahocorasick.Automaton) -> float:
    hits: dict[int, tuple[float, int]] = {}
    covered = []
    for last, (length, weight, stem) in automaton.iter(text):
        start, end = last + 1 - length, last + 1
        if start and text[start - 1].isalnum() or not stem and text[end : end + 1].isalnum():
            continue
        if weight:
            hits[start] = max(hits.get(start, (0.0, 0)), (weight, end))
        else:
            covered.append((start, end))
    # Both in text order: of the exceptions begun so far, the one that ends last decides.
    covered.sort(reverse=True)
    total, furthest = 0.0, 0
    for start, (weight, end) in sorted(hits.items()):
        while covered and covered[-1][0] <= start:
            furthest = max(furthest, covered.pop()[1])
        total += weight if end > furthest else 0.0
    return total


def _density(text: str, automaton: ahocorasick.Automaton) -> float:
    weight = _hits(folded(text), automaton)
    return weight / math.sqrt(PRIOR_WORDS + text.count(" ") + 1) if weight else 0.0


def density(text: str, lexicon: dict[str, float] = LEXICON, exceptions: tuple[str, ...] = EXCEPTIONS) -> float:
    """Hit weight over the square root of the length in words: a few insults count for
    less in a long text, but never vanish in it."""
    return _density(text, _automaton(tuple(lexicon.items()), exceptions))


def densities(text: str, lexicon: dict[str, float] = LEXICON, exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """:func:`density` of a text column; null counts as empty."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(tuple(lexicon.items()), exceptions)
        for texts in batches:
            yield pd.Series([_density(t, automaton) if t else 0.0 for t in texts], dtype="float64")

    return of(F.col(text))


# Lengths of the word beginnings that can be learned as stems.
STEMS = range(4, 8)


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents that hold each word or stem, by label."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = set(_WORD.findall(folded(text or "")))
            counts[label].update(words)
            counts[label].update({w[:n] + "*" for w in words for n in STEMS if len(w) > n})
        both = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"term": both, "clean": [counts[0][t] for t in both], "toxic": [counts[1][t] for t in both]})


def learned_terms(labelled: DataFrame, *, strength: float = 24.0, odds: float = 8.0, max_terms: int = 4096) -> dict[str, float]:
    """Words and stems that mark toxic texts, with weights, from ``labelled`` (``text``,
    ``label`` 0 or 1).

    A term is taken when it is at least ``odds`` times likelier in toxic texts and its
    log-likelihood ratio reaches ``strength``, which chance does not give any of some
    million terms. Equal texts count once. The strongest ``max_terms`` are returned.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int")).dropDuplicates(["text"])
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return {}
    counts = rows.mapInPandas(_terms, "term string, clean bigint, toxic bigint").groupBy("term")
    p, q = (F.col("toxic") + 0.5) / (totals[1] + 1), (F.col("clean") + 0.5) / (totals[0] + 1)
    base = totals[1] / (totals[0] + totals[1])
    n = F.col("toxic") + F.col("clean")
    found = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", p / q)
        .withColumn(
            "gain",
            2 * F.col("toxic") * F.log(F.col("toxic") / n / base)
            + F.when(F.col("clean") > 0, 2 * F.col("clean") * F.log(F.col("clean") / n / (1 - base))).otherwise(0.0),
        )
        .where((F.col("ratio") >= odds) & (F.col("gain") >= strength))
        .orderBy(F.desc("gain"), "term")
        .limit(max_terms)
    )
    return {r["term"]: min(4.0, math.log(r["ratio"])) / 2 for r in found.collect()}


def fit_curve(labelled: DataFrame, *, ridge: float = 1e-3, steps: int = 50) -> Curve:
    """Fit the curve to ``labelled`` (``density``, ``label`` 0 or 1) by Newton's method.

    Rows with the same density count together, so only (density, rows, toxic rows)
    reach the driver. Without both labels the default curve is returned.
    """
    rows = labelled.where(F.col("label").isin(0, 1))
    rows = rows.groupBy(F.round("density", 2).alias("x")).agg(F.count("label").alias("n"), F.sum("label").alias("y"))
    points = [(r["x"], r["n"], r["y"]) for r in rows.collect()]
    if not 0 < sum(y for _, _, y in points) < sum(n for _, n, _ in points):
        return DEFAULT_CURVE
    a = b = 0.0
    total = sum(n for _, n, _ in points)
    for _ in range(steps):
        ga, gb, haa, hab, hbb = 0.0, -ridge * total * b, 1e-9, 0.0, ridge * total
        for x, n, y in points:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x))))
            r, v = y - n * p, n * p * (1 - p)
            ga, gb, haa, hab, hbb = ga + r, gb + r * x, haa + v, hab + v * x, hbb + v * x * x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        a, b = a + max(-2.0, min(2.0, da)), b + max(-5.0, min(5.0, db))
        if abs(da) + abs(db) < 1e-9:
            break
    return Curve(a, max(b, 0.0))


@dataclass(frozen=True)
class Model:
    """What scores a text: the lexicon, its exceptions and the fitted curve."""

    lexicon: dict[str, float]
    curve: Curve
    exceptions: tuple[str, ...] = EXCEPTIONS

    def score(self, text: str) -> Column:
        curve = self.curve
        return 1 / (1 + F.exp(-(F.lit(curve.intercept) + F.lit(curve.slope) * densities(text, self.lexicon, self.exceptions))))


DEFAULT_MODEL = Model(LEXICON, DEFAULT_CURVE)


def train(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 12_000
) -> Model:
    """A model fitted to labelled documents.

    Terms and stems that the labels single out join the built-in lexicon, which knows
    English only. ``max_rows`` labelled rows are used, a random choice that is the same
    on every run; being so few, they are broadcast and the documents stay in place.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("_k"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("_k"), "_k")
        .limit(max_rows)
    )
    sample = stored(
        docs.select(F.col(key).alias("_k"), F.col(text).alias("text")).join(F.broadcast(chosen), "_k").select("text", "label"),
        "toxicity-labels",
    )
    lexicon = LEXICON | learned_terms(sample)
    curve = fit_curve(sample.select(densities("text", lexicon).alias("density"), "label"))
    return Model(lexicon, curve)


def toxicity(docs: DataFrame, *, text: str = "text", model: Model = DEFAULT_MODEL, into: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``into``, one row per row. Empty and null texts
    get the score of a text without hits. A column of that name is replaced."""
    return docs.withColumn(into, model.score(text))
