"""Random forests for tables of any size.

Values are first put in at most 64 bins a feature, which makes a row a few bytes. The trees
then grow level by level. For every node, Spark tasks count the rows and add up the labels by bin,
the sums of all tasks are added, and the node is split where the labels differ most. Every tree
sees every row a random number of times, and every node asks one of a few random features.

A forest tells the mean label of similar rows. For labels 0 and 1, that is the chance of a 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.reuse import persisted

BINS = 64
# Rows from which the limits of the bins are taken, about; all rows are counted.
ROWS_FOR_BINS = 100_000
# Binned rows that are counted at a time, few enough for a processor's cache, and nodes whose sums are added by one task.
CHUNK, BLOCK = 1 << 15, 64
SPLITS = "tree int, block int, asked array<int>, cut array<int>, below array<double>, above array<double>"


def _nodes(values: np.ndarray, rows: np.ndarray, feature: np.ndarray, limit: np.ndarray, levels: int) -> np.ndarray:
    """The node of one tree that each of ``rows`` gets to. The nodes below i are 2i+1 and, for larger values, 2i+2."""
    flat, start = values.reshape(-1), rows * values.shape[1]
    node = np.zeros(len(rows), np.int64)
    for _ in range(levels):
        larger = flat.take(start + feature.take(node)) > limit.take(node)
        node *= 2
        node += 1
        node += larger
    return node


@dataclass
class Forest:
    """Per tree and node: the feature asked, the largest value that goes left, and the mean label."""

    features: list[str]
    feature: np.ndarray
    limit: np.ndarray
    mean: np.ndarray

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """``rows`` with the forest's mean label for each."""
        levels = int(math.log2(self.mean.shape[1] + 1)) - 1
        feature, limit, mean = self.feature, self.limit, self.mean

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            values = np.column_stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns])
            values[np.isnan(values)] = np.finfo(np.float64).max
            every = np.arange(len(values))
            trees = [m[_nodes(values, every, f, at, levels)] for f, at, m in zip(feature, limit, mean, strict=True)]
            return pd.Series(np.mean(trees, axis=0))

        return rows.withColumn(name, predicted(*[F.col(c).cast("double") for c in self.features]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a table with a row per node, replacing an earlier one."""
        tree, node = np.indices(self.mean.shape, np.int32).reshape(2, -1)
        names = np.array(self.features)[self.feature.reshape(-1)]
        columns = {"tree": tree, "node": node, "feature": names, "at_most": self.limit.reshape(-1), "mean": self.mean.reshape(-1)}
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.mode("overwrite").parquet(path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The forest that ``Forest.save`` wrote to ``path``."""
    nodes = spark.read.parquet(path).toPandas().sort_values(["tree", "node"])
    features = sorted(nodes["feature"].unique())
    shape = (nodes["tree"].max() + 1, -1)
    feature = np.searchsorted(features, nodes["feature"].to_numpy(str))
    return Forest(features, *[a.reshape(shape) for a in (feature, nodes["at_most"].to_numpy(), nodes["mean"].to_numpy())])


def _limits(values: np.ndarray) -> np.ndarray:
    """Limits between the bins: between all values if they are few, else into bins of like size."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    between = (found[:-1] + found[1:]) / 2
    if len(found) <= BINS:
        return between
    # The nearest place for each limit, so that a value as common as several bins gets one of its own.
    upto, wanted = counts.cumsum(), np.arange(1, BINS) * (counts.sum() / BINS)
    at = np.searchsorted(upto, wanted)
    at -= wanted - (upto - counts)[at] < upto[at] - wanted
    return between[np.unique(np.clip(at, 0, len(between) - 1))]


def _binned(limits: list[np.ndarray]):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, n = TaskContext.get().partitionId(), [], 0, 0

        def packed() -> pa.RecordBatch:
            bins, labels = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_pydict({"part": [part], "chunk": [n], "bins": [bins.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            *values, labels = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns)
            if np.isnan(labels).any():
                raise ValueError("a label is null or NaN")
            held.append((np.column_stack([np.searchsorted(at, v) for at, v in zip(limits, values, strict=True)]).astype(np.uint8), labels))
            size += len(labels)
            if size >= CHUNK:
                yield packed()
                held, size, n = [], 0, n + 1
        if size:
            yield packed()

    return work


def _asked(seed: int, tree: int, level: int, features: int, ask: int) -> np.ndarray:
    """The random features that each node of a level may ask."""
    return np.random.default_rng([seed, tree, level]).random((2**level, features)).argsort(axis=1)[:, :ask]


def _counted(feature: np.ndarray, cut: np.ndarray, is_open: np.ndarray, level: int, features: int, ask: int, times: np.ndarray, seed: int):
    """Per tree and block of nodes: rows and sum of labels by feature asked, node and bin."""
    trees, width = len(feature), 2**level

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, part = np.zeros((trees, 2, ask, width * BINS)), None
        for chunk in (c for batch in batches for c in batch.to_pylist()):
            part = chunk["part"] if part is None else part
            bins, labels = np.frombuffer(chunk["bins"], np.uint8).reshape(-1, features), np.frombuffer(chunk["labels"])
            for t in range(trees):
                rng = np.random.default_rng([seed, chunk["part"], chunk["chunk"], t])
                taken = times[rng.integers(0, len(times), len(labels), np.uint16)]
                rows = np.flatnonzero(taken > 0)
                node = _nodes(bins, rows, feature[t], cut[t], level) - (width - 1)
                if not is_open[t].all():
                    kept = is_open[t][node]
                    rows, node = rows[kept], node[kept]
                weight, flat, start, first = taken[rows].astype(np.float64), bins.reshape(-1), rows * features, node * BINS
                weighted = weight * labels[rows]
                for k, asked in enumerate(np.ascontiguousarray(_asked(seed, t, level, features, ask).T)):
                    key = first + flat.take(start + asked.take(node))
                    sums[t, 0, k] += np.bincount(key, weight, width * BINS)
                    sums[t, 1, k] += np.bincount(key, weighted, width * BINS)
        if part is not None:
            for t in range(trees):
                for block in range(0, width, BLOCK):
                    found = sums[t, :, :, block * BINS : (block + BLOCK) * BINS].tobytes()
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "block": pa.array([block], pa.int32()), "part": [part], "sums": [found]})

    return work


def _best_splits(ask: int):
    """For each node of a block the split that leaves the least variance; -1 if none leaves less."""

    def work(table: pa.Table) -> pa.Table:
        parts = table.sort_by("part")["sums"]
        rows, labels = sum(np.frombuffer(p.as_py()) for p in parts).reshape(2, ask, -1, BINS).cumsum(axis=3).transpose(0, 2, 1, 3)
        all_rows, all_labels = rows[:, :, -1:], labels[:, :, -1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = labels**2 / rows + (all_labels - labels) ** 2 / (all_rows - rows) - all_labels**2 / all_rows
            gain = np.where((rows > 0) & (rows < all_rows) & (gain > 0), gain, 0.0).reshape(len(rows), -1)
            best, node = gain.argmax(axis=1), np.arange(len(rows))
            splits = gain[node, best] > 0
            n, s = (x.reshape(len(rows), -1)[node, best] for x in (rows, labels))
            total, of_all = all_rows[:, 0, 0], all_labels[:, 0, 0]
            below, above = np.where(splits, s / n, of_all / total), np.where(splits, (of_all - s) / (total - n), of_all / total)
        asked = np.where(splits, best // BINS, -1).astype(np.int32)
        found = {"asked": [asked], "cut": [(best % BINS).astype(np.int32)], "below": [below], "above": [above]}
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1]} | found)

    return work


def fit_forest(train: DataFrame, features: list[str], label: str, *, trees: int, depth: int, seed: int, rate: float = 0.8) -> Forest:
    """A forest fitted on all rows of ``train``; each tree takes a row ``rate`` times on average."""
    rows = train.select(*[F.col(c).cast("double") for c in [*features, label]])
    n = rows.count()
    if not n:
        raise ValueError("no rows to fit a forest on")
    shown = rows.select(*features).sample(min(1.0, ROWS_FOR_BINS / n), seed).toPandas()
    limits = [_limits(shown[c].to_numpy(np.float64)) for c in features]
    # How often a row is taken follows a Poisson distribution, looked up by a random number below 2**16.
    chances = np.cumsum([math.exp(-rate) * rate**k / math.factorial(k) for k in range(12)])
    times = np.searchsorted(chances, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)
    ask, size = math.ceil(math.sqrt(len(features))), 2 ** (depth + 1) - 1
    feature, cut = np.zeros((trees, size), np.int64), np.full((trees, size), BINS, np.int64)
    limit, mean, is_open = np.full((trees, size), np.inf), np.zeros((trees, size)), np.ones((trees, 1), bool)
    with persisted(rows.mapInArrow(_binned(limits), "part bigint, chunk bigint, bins binary, labels binary")) as binned:
        for level in range(depth):
            work = _counted(feature, cut, is_open, level, len(features), ask, times, seed)
            counted = binned.mapInArrow(work, "tree int, block int, part bigint, sums binary")
            is_open = np.zeros((trees, 2 ** (level + 1)), bool)
            for found in counted.groupBy("tree", "block").applyInArrow(_best_splits(ask), SPLITS).collect():
                t, asked = found["tree"], _asked(seed, found["tree"], level, len(features), ask)
                for i, (k, at, below, above) in enumerate(zip(found["asked"], found["cut"], found["below"], found["above"], strict=True), found["block"]):
                    node = 2**level - 1 + i
                    if k >= 0:
                        feature[t, node], cut[t, node] = asked[i, k], at
                        limit[t, node] = limits[asked[i, k]][at]
                        is_open[t, 2 * i : 2 * i + 2] = True
                    # A node without rows lies below one that wasn't split, and keeps its mean.
                    mean[t, 2 * node + 1 : 2 * node + 3] = (mean[t, node],) * 2 if math.isnan(below) else (below, above)
    return Forest(features, feature, limit, mean)
