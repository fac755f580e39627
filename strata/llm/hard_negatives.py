"""Hard negatives for contrastive training, by exact integer inner products.

A hard negative is a row of another label that scores nearly as high as one of the
anchor's positives, the best rows of its own label. Vectors are scaled and rounded down
to integers, so scores are exact and the choice is the same on every run.

Products are Kronecker-packed. Several candidates' components, shifted so that none is
negative, share one wide integer, each in a field wide enough for its whole inner
product. Multiplying the packed integers by an anchor's components and adding up gives
all these inner products at once; shifting and masking takes them apart again. The wide
integers are kept as doubles, which hold integers below 2**53 exactly, so that the
matrix library does the multiplying.

Anchors and candidates are cut into blocks, and one task multiplies a block of each. A
first pass finds the positives. It sets the range of scores that a negative must lie in,
and a second pass takes the best rows of other labels within it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import one_row_per_key, stored

# A double holds every integer of up to so many bits.
WORD_BITS = 53
# Vectors of a block, anchors or candidates, take up so many bytes at most.
BLOCK_BYTES = 8 << 20
# Scores held at a time while a block is searched.
SCORES_AT_ONCE = 1 << 21
# A vector's squared length stays below this, so that every score fits 64 bits.
LONGEST = 2.0**62

NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``anchors`` with every row of ``candidates``.

    Both hold 64-bit integers, and every inner product must fit 64 bits.
    """
    low_a, low_c = int(anchors.min()), int(candidates.min())
    a, c = anchors - low_a, candidates - low_c
    top_a, top_c = int(a.max()), int(c.max())
    field = (a.shape[1] * top_a * top_c).bit_length()
    if field > WORD_BITS:  # not even one fits: halve the digits of the larger factor
        if top_a > top_c:
            return packed_products(candidates, anchors).T
        half = top_c.bit_length() // 2
        upper, lower = packed_products(a, c >> half), packed_products(a, c & ((1 << half) - 1))
        return (upper << half) + lower + low_c * a.sum(axis=1)[:, None] + low_a * candidates.sum(axis=1)[None, :]
    field = max(field, 1)
    fields = min(WORD_BITS // field, len(c))
    packed = np.zeros((-(-len(c) // fields), c.shape[1]), np.int64)
    for f in range(fields):
        part = c[f::fields]
        packed[: len(part)] += part << (field * f)
    sums = (a.astype(np.float64) @ packed.astype(np.float64).T).astype(np.int64)
    out = np.empty((len(a), len(c)), np.int64)
    for f in range(fields):
        width = len(range(f, len(c), fields))
        out[:, f::fields] = (sums[:, :width] >> (field * f)) & ((1 << field) - 1)
    # (a + low_a)(c + low_c) = a c + low_c a + low_a (c + low_c), summed over the components.
    return out + low_c * a.sum(axis=1)[:, None] + low_a * candidates.sum(axis=1)[None, :]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores, ties by smaller id; NONE never counts."""
    floor = np.partition(scores, -k, axis=1)[:, -k] if k < scores.shape[1] else np.full(len(scores), NONE)
    rows, cols = np.nonzero((scores >= floor[:, None]) & (scores != NONE))
    order = np.lexsort((ids[cols], -scores[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    top = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[top], cols[top]


def _integers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def _sides(table: pa.Table, scale: float):
    """Anchors and candidates of a tile, each with ids, labels and integer components; the
    third is the table's anchor rows. A side may be empty."""
    asks = table["asks"].to_numpy()
    ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), _integers(table["vector"], scale)
    return (ids[asks], labels[asks], vectors[asks]), (ids[~asks], labels[~asks], vectors[~asks]), table.filter(pa.array(asks))


def _positives(k: int, scale: float) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        (a_ids, a_labels, a), (c_ids, c_labels, c), _ = _sides(table, scale)
        found = [(np.empty(0, np.int64),) * 3]
        order = np.argsort(c_labels, kind="stable")
        c_ids, c_labels, c = c_ids[order], c_labels[order], c[order]
        for label in np.unique(a_labels):
            own = np.flatnonzero(a_labels == label)
            lo, hi = np.searchsorted(c_labels, [label, label + 1])
            step = max(1, SCORES_AT_ONCE // max(1, hi - lo))
            for at in range(0, len(own) if hi > lo else 0, step):
                rows = own[at : at + step]
                scores = packed_products(a[rows], c[lo:hi])
                scores[a_ids[rows, None] == c_ids[None, lo:hi]] = NONE
                r, col = _best(scores, c_ids[lo:hi], k)
                found.append((a_ids[rows[r]], c_ids[lo + col], scores[r, col]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.table(dict(zip(["anchor_id", "id", "score"], columns, strict=True)))

    return work


def negative_range(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest integer score of ``low`` to ``high`` percent of ``positive``, without
    a product that could overflow."""
    whole, rest = positive // 100, positive % 100
    return low * whole - (-low * rest // 100), high * whole + high * rest // 100


def _negatives(k: int, scale: float, low: int, high: int) -> Callable[[pa.Table], pa.Table]:
    def work(table: pa.Table) -> pa.Table:
        (a_ids, a_labels, a), (c_ids, c_labels, c), asked = _sides(table, scale)
        found = [(np.empty(0, np.int64),) * 5]
        if len(a) and len(c):
            each = asked["positives"].combine_chunks()
            owner = np.repeat(np.arange(len(each)), np.diff(each.offsets.to_numpy()))
            p_ids, p_scores = (each.flatten().field(n).to_numpy() for n in ("id", "score"))
            least, most = negative_range(p_scores, low, high)
            step = max(1, SCORES_AT_ONCE // len(c))
            for at in range(0, len(a), step):
                scores = packed_products(a[at : at + step], c)
                scores[(a_labels[at : at + step, None] == c_labels[None, :]) | (a_ids[at : at + step, None] == c_ids[None, :])] = NONE
                here = np.flatnonzero((owner >= at) & (owner < at + step))
                for p in np.array_split(here, -(-len(here) // step) or 1):
                    near = scores[owner[p] - at]
                    near[(near < least[p, None]) | (near > most[p, None])] = NONE
                    r, col = _best(near, c_ids, k)
                    found.append((a_ids[owner[p[r]]], p_ids[p[r]], p_scores[p[r]], c_ids[col], near[r, col]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "id", "score"], columns, strict=True)))

    return work


def _usable(vector: str, scale: float) -> Column:
    """Neither null nor empty, every component finite, and short enough for 64-bit scores."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    length = F.aggregate(v, F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    return F.coalesce((F.size(v) > 0) & finite & (length < LONGEST), F.lit(False))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    scale: float = 256.0,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """The hardest negatives of every anchor and positive: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Each component becomes the integer ``floor(scale * x)``; a score is the inner product
    with the anchor. The anchor's positives are its ``positives`` best rows of the same
    label; negatives are the ``negatives`` best rows of other labels that score between
    ``percent[0]`` and ``percent[1]`` hundredths of the positive. Ties go to the smaller
    key. ``anchors`` says which rows are anchors.

    Rows with a null key or label, or a vector that is null, empty, not finite in every
    component or over 2**31 long once scaled, take no part. Vectors are only compared
    with those of as many components. Of rows that share a key one takes part, that with
    the smallest label and vector. An anchor alone with its label has no rows.
    """
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(label).cast("bigint").alias("label"),
        F.col(vector).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    rows = one_row_per_key(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable("vector", scale)), "id")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("a"), F.max(F.size("vector")).alias("dim")).first()
    per_block = max(1, BLOCK_BYTES // (8 * (sizes["dim"] or 1)))
    a_blocks, c_blocks = -(-sizes["a"] // per_block) or 1, -(-sizes["n"] // per_block) or 1

    def dealt(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def tiles(asking: DataFrame):
        """Every block of anchors beside every block of candidates."""
        asked = asking.select("*", dealt(a_blocks, 1).alias("ab"), every(c_blocks).alias("cb"))
        offered = rows.select("id", "label", "vector", F.lit(False).alias("asks"), every(a_blocks).alias("ab"), dealt(c_blocks, 2).alias("cb"))
        return asked.unionByName(offered, allowMissingColumns=True).groupBy("ab", "cb", F.size("vector").alias("dim"))

    def first(found: DataFrame, of: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("asks")
    best = tiles(asking).applyInArrow(_positives(positives, scale), "anchor_id bigint, id bigint, score bigint")
    near = first(best, ["anchor_id"], positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    near = stored(near, "positives")
    with_positives = asking.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    found = tiles(with_positives).applyInArrow(
        _negatives(negatives, scale, *percent),
        "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint",
    )
    return first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
