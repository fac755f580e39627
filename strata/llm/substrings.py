"""Removal of passages that repeat across documents, by hashing lines.

Every text is cut into units: its lines, and long lines further at places that their own
words choose, so that a passage pasted into the middle of a paragraph gives the same
units wherever it stands. Units are normalised (words without case or punctuation) and
hashed, and the digests are grouped over the whole corpus. The document with the
smallest key keeps a repeated unit, at its first place; all others lose it. A line that
is a whole line elsewhere too goes whatever its length. Otherwise runs of repeated units are
cut only when they hold ``min_words`` words together, so sentences keep their stock
phrases. Lines without any word stay. Positions refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import Words, mix, words_of

# Inside a long line, a cut falls before the word with the smallest hash of each run of
# this many words: no two cuts are further apart, wherever the line begins.
WINDOW = 10
MIN_WORDS = 25

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Units(NamedTuple):
    """First word, number of words, digest and line of every unit; number of words, number
    of units and digest of every line. A line of one unit has that unit's digest."""

    starts: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray
    line: np.ndarray
    line_sizes: np.ndarray
    line_units: np.ndarray
    line_digests: np.ndarray


def _cuts(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of every unit and of every line, over all texts."""
    n = len(w.hashes)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    fresh = np.zeros(n, bool)
    fresh[w.first[:-1][w.first[:-1] < w.first[1:]]] = True
    breaks = np.concatenate([[0], np.cumsum(w.data == 10)])
    line = breaks[w.start]
    fresh[1:] |= line[1:] != line[:-1]
    lines = np.flatnonzero(fresh)
    group = np.cumsum(fresh)
    if n >= WINDOW:
        best = np.arange(n - WINDOW + 1)
        for j in range(1, WINDOW):
            other = np.arange(j, n - WINDOW + 1 + j)
            best = np.where(w.hashes[other] <= w.hashes[best], other, best)
        inside = group[: n - WINDOW + 1] == group[WINDOW - 1 :]
        fresh[best[inside]] = True
    return np.flatnonzero(fresh), lines


def _hashed(w: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words and digest of the runs of words that begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(w.hashes)))
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    place = np.arange(len(w.hashes)) - np.repeat(starts, sizes)
    mixed = mix(w.hashes + (place.astype(np.uint64) + np.uint64(1)) * _STEP)
    return sizes, mix(np.add.reduceat(mixed, starts) + sizes.astype(np.uint64))


def _units(w: Words) -> Units:
    starts, lines = _cuts(w)
    line = np.searchsorted(lines, starts, side="right") - 1
    line_sizes, line_digests = _hashed(w, lines)
    return Units(starts, *_hashed(w, starts), line, line_sizes, np.bincount(line, minlength=len(lines)), line_digests)


def _digests(min_words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(digest, id, is_line) once for each distinct unit of a document, and for each line of
        several units that is too short to be cut as a run of them. ``is_line`` tells whether the
        document has it as a whole line."""
        for batch in batches:
            ids = batch.column(0)
            for at, w in words_of(batch.column(1)):
                u = _units(w)
                short = (u.line_units > 1) & (u.line_sizes < min_words)
                first = u.starts[np.searchsorted(u.line, np.flatnonzero(short))]
                digests = np.concatenate([u.digests, u.line_digests[short]])
                text = np.searchsorted(w.first, np.concatenate([u.starts, first]), side="right") - 1
                is_line = np.concatenate([u.line_units[u.line] == 1, np.ones(len(first), bool)])
                order = np.lexsort((~is_line, digests, text))
                text, digests, is_line = text[order], digests[order], is_line[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[new].view(np.int64)), ids.take(pa.array(text[new] + at)), pa.array(is_line[new])],
                    ["digest", "id", "is_line"],
                )

    return work


def _repeated(own: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which digests of a text earlier documents hold, or stood earlier in the text itself."""
    repeated = np.ones(len(own), bool)
    repeated[np.unique(own, return_index=True)[1]] = False
    return repeated | np.isin(own, elsewhere) if len(elsewhere) else repeated


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]]))).tolist()
    return zip(edges[::2], edges[1::2], strict=True)


def _spans(w: Words, t: int, u: Units, elsewhere: np.ndarray, lines: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Byte ranges of text ``t`` to remove: repeated lines, and long runs of repeated units.
    Earlier documents hold the units ``elsewhere``, and ``lines`` as whole lines."""
    a, b = np.searchsorted(u.starts, w.first[t : t + 2])
    if a == b:
        return []
    starts, sizes, line = u.starts[a:b], u.sizes[a:b], u.line[a:b]
    repeated = _repeated(u.digests[a:b], elsewhere)
    gone = _repeated(u.line_digests[line[0] : line[-1] + 1], lines)[line - line[0]]
    for i, j in _runs(repeated):
        if sizes[i:j].sum() >= min_words:
            gone[i:j] = True
    return [(int(w.start[starts[i]]), int(w.end[starts[j - 1] + sizes[j - 1] - 1])) for i, j in _runs(gone)]


def _cut(min_words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [n for n in batch.schema.names if n not in ("_elsewhere", "_lines")]
            texts, known = batch.column("_text"), (batch.column("_elsewhere"), batch.column("_lines"))
            clean, removed = [], []
            for at, w in words_of(texts):
                units = _units(w)
                for t in range(len(w)):
                    listed = [k[at + t].values for k in known]
                    elsewhere, lines = (x.to_numpy().view(np.uint64) if x is not None else np.empty(0, np.uint64) for x in listed)
                    base, raw = int(w.bounds[t]), w.data[w.bounds[t] : w.bounds[t + 1]].tobytes()
                    parts, spans, done, chars = [], [], 0, 0
                    for a, b in _spans(w, t, units, elsewhere, lines, min_words):
                        before, gone = raw[done : a - base].decode(), raw[a - base : b - base].decode()
                        start = chars + len(before)
                        chars, done = start + len(gone), b - base
                        parts.append(before)
                        spans.append({"start": start, "end": chars})
                    clean.append("".join(parts) + raw[done:].decode() if texts[at + t].is_valid else None)
                    removed.append(spans)
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch.column(n) if n != "_text" else pa.array(clean, pa.string()) for n in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, span)], [*keep, "_removed"])

    return work


def without_repeats(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, removed: str = "removed"
) -> DataFrame:
    """``docs`` (``key``, ``text``) with repeated lines and passages cut out of ``text``.

    ``removed`` lists the character ranges cut, as offsets into the original text. One
    row per row; a null text stays null. A row with a null key is not compared with
    other rows; rows that share a key count as one document.
    """
    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    kind = docs.schema[key].dataType.simpleString()
    units = rows.where(F.col("_id").isNotNull()).mapInArrow(_digests(min_words), f"digest bigint, id {kind}, is_line boolean")
    units = stored(units, "units")
    first_line = F.min(F.when(F.col("is_line"), F.col("id"))).alias("line_owner")
    owners = units.groupBy("digest").agg(F.min("id").alias("owner"), first_line, F.max("id").alias("last")).where("owner < last")
    lost = units.join(owners.select("digest", "owner", "line_owner"), "digest").where("owner < id")
    again = F.when(F.col("is_line") & (F.col("line_owner") < F.col("id")), F.col("digest"))
    lists = lost.groupBy("id").agg(F.collect_set("digest").alias("_elsewhere"), F.collect_set(again).alias("_lines"))
    joined = rows.join(lists, rows["_id"] == lists["id"], "left").select("_id", "_text", "_elsewhere", "_lines")
    out = joined.mapInArrow(_cut(min_words), f"_id {kind}, _text string, _removed array<struct<start:int,end:int>>")
    return out.select(F.col("_id").alias(key), F.col("_text").alias(text), F.col("_removed").alias(removed))
