"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and candidates are cut into blocks, and every pair of blocks is one tile of the
product matrix, worked on by one task. A tile first multiplies vectors rounded to 8-bit
integers. The rounding errors are known, so each product comes with a bound on its
error; only candidates whose upper bound reaches the k-th best lower bound are computed
again from the original vectors. Each tile hands on at most k rows a query, and heaps
merge these into the result. Nothing is approximated: the bounds never exclude a true
neighbour.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import one_row_per_key

# Candidates are sent once for each block of queries, so these blocks are as large as memory allows:
# so many rows, or fewer if the vectors of a block take up more than BLOCK_BYTES.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 16384
BLOCK_BYTES = 16 << 20
# Sums of so many products of two 8-bit codes are exact in single precision.
EXACT_IN_FLOAT = 2**24 // 127**2


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _quantized(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes (held as floats wide enough to multiply them exactly), their scale, and the
    length of the rounding error of each row."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale)
    return codes.astype(np.float32 if codes.shape[1] <= EXACT_IN_FLOAT else np.float64), scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-by-row cosine in double precision; equal rows give equal results. Rows are
    scaled by their largest component first, so that no square over- or underflows."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    dot = (a * b).sum(axis=1)
    return dot / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _best_in_tile(q_ids, queries, c_ids, candidates, k: int) -> list[tuple]:
    """Rows (query, candidate, score) of the k best candidates of each query."""
    unit = [m / np.abs(m).max(axis=1, keepdims=True) for m in (queries, candidates)]
    unit = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in unit]
    (qc, qs, qe), (cc, cs, ce) = _quantized(unit[0]), _quantized(unit[1])
    out = []
    for a in range(0, len(q_ids), 128):
        b = min(a + 128, len(q_ids))
        rough = (qc[a:b] @ cc.T) * qs[a:b, None] * cs[None, :]
        # |x.y - x'.y'| <= |x||y - y'| + |y'||x - x'| for unit x and y; the last term covers float rounding.
        slack = ce[None, :] + (1 + ce[None, :]) * qe[a:b, None] + 1e-6
        own = q_ids[a:b, None] == c_ids[None, :]
        low = np.where(own, -np.inf, rough - slack)
        floor = np.partition(low, -k, axis=1)[:, -k] if k < low.shape[1] else np.full(b - a, -np.inf)
        rows, cols = np.nonzero((rough + slack >= floor[:, None]) & ~own)
        # Many equal vectors may survive together, so they are scored a piece at a time.
        score = np.concatenate(
            [_cosines(queries[a + rows[i : i + 65536]], candidates[cols[i : i + 65536]]) for i in range(0, len(rows), 65536)]
            or [np.empty(0)]
        )
        order = np.lexsort((c_ids[cols], -score, rows))
        rows, cols, score = rows[order], cols[order], score[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = place < k
        out.append((q_ids[a + rows[top]], c_ids[cols[top]], score[top]))
    return out


def _tile(k: int):
    def work(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        ids, vectors = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks())
        q, c = is_query, ~is_query
        found = _best_in_tile(ids[q], vectors[q], ids[c], vectors[c], k) if q.any() and c.any() else []
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, int)] * 2 + [np.empty(0)]
        return pa.table(
            {"query_id": pa.array(parts[0], pa.int64()), "id": pa.array(parts[1], pa.int64()), "score": pa.array(parts[2], pa.float64())}
        )

    return work


def _merge(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One heap per query of the partition, its worst row on top."""
        heaps: dict[int, list] = {}
        for batch in batches:
            for query, row, score in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -row))
        rows = [(q, n, -i, s) for q, h in heaps.items() for n, (s, i) in enumerate(sorted(h, reverse=True), 1)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "rank", "id", "score"]
        )

    return work


def usable(vector: str) -> Column:
    """Neither null, empty nor zero, and without null, infinite or NaN components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, *, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows most similar to each query: ``query_id``, ``rank``, ``key``, ``score``.

    ``queries`` says which rows of ``vectors`` are queries; candidates are all rows but
    those with the query's own key. Ties go to the smaller key. Unusable vectors and
    null keys take no part; vectors of another length than a query's are no
    candidates for it. Of rows that share a key one takes part, that with the smallest vector.
    """
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), queries.alias("is_query")
    ).where(F.col("id").isNotNull() & usable("vector"))
    rows = one_row_per_key(rows, "id")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q"), F.max(F.size("vector")).alias("dim")).first()
    fit = max(1, BLOCK_BYTES // (4 * (counts["dim"] or 1)))
    q_blocks, c_blocks = -(-counts["q"] // min(fit, QUERY_BLOCK)) or 1, -(-counts["n"] // min(fit, CANDIDATE_BLOCK)) or 1

    def dealt(n: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = rows.where("is_query").select("id", "vector", "is_query", dealt(q_blocks, 1).alias("qb"), every(c_blocks).alias("cb"))
    offered = rows.select("id", "vector", F.lit(False).alias("is_query"), every(q_blocks).alias("qb"), dealt(c_blocks, 2).alias("cb"))
    tiles = asked.unionByName(offered).groupBy("qb", "cb", F.size("vector").alias("dim"))
    best = tiles.applyInArrow(_tile(k), "query_id bigint, id bigint, score double")
    return (
        best.repartition("query_id")
        .mapInArrow(_merge(k), "query_id bigint, rank int, id bigint, score double")
        .withColumnRenamed("id", key)
    )
