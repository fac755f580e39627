"""Document quality by a small convolutional network over bytes.

Each byte becomes a short learned vector, and learned filters slide over the text, eight
bytes wide and four apart. A text is read in overlapping chunks that cover it from end to
end. Each filter's strongest answer within a chunk is kept, a hidden layer weighs these
answers together with how much text the chunk holds, and the mean over the chunks gives
the text's probability.

Training is spread over Spark tasks. In each round, every task goes on from the same
weights with its own share of the labelled chunks, and the mean of the weights it and the
others arrive at starts the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

STRIDE = 4
EMBED = 8
FILTERS = 32
HIDDEN = 16
# Bytes of a chunk, and from one chunk's start to the next.
CHUNK, CHUNK_STEP = 1024, 512
# Bytes scored at a time; a longer text is scored in pieces.
PIECE_BYTES = 1 << 20

SHARES, ROUNDS, STEPS, BATCH, RATE = 4, 10, 60, 64, 0.004

Weights = dict[str, np.ndarray]


def initial_weights(seed: int = 0) -> Weights:
    """Random filters; the byte 0, which fills up chunks, counts as nothing."""
    rng = np.random.default_rng(seed)
    wide = STRIDE * EMBED
    weights = {
        "bytes": rng.normal(0, 0.5, (256, EMBED)),
        # Each filter covers two strides: its left and its right half.
        "filters": rng.normal(0, (2 * wide) ** -0.5, (wide, 2 * FILTERS)),
        "bias": np.zeros(FILTERS),
        # The last row is for how full the chunk is.
        "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)),
        "hidden_bias": np.full(HIDDEN, 0.1),
        "out": rng.normal(0, HIDDEN**-0.5, HIDDEN),
        "out_bias": np.zeros(1),
    }
    weights["bytes"][0] = 0
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _answers(weights: Weights, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedded strides of ``data`` (..., bytes) and every filter's answer at each of them."""
    strides = weights["bytes"][data].reshape(*data.shape[:-1], -1, STRIDE * EMBED)
    halves = strides @ weights["filters"]
    answers = halves[..., :FILTERS] + weights["bias"]
    answers[..., :-1, :] += halves[..., 1:, FILTERS:]
    return strides, np.maximum(answers, 0, out=answers)


def _logits(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["out"] + weights["out_bias"][0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def gradients(weights: Weights, chunks: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss over ``chunks`` (rows of CHUNK bytes, filled up with 0)."""
    strides, answers = _answers(weights, chunks)
    # Strides past the end of the text give no answer.
    text = chunks.reshape(len(chunks), -1, STRIDE).any(axis=2)
    answers *= text[:, :, None]
    at = answers.argmax(axis=1)
    pooled = np.take_along_axis(answers, at[:, None, :], axis=1)[:, 0, :]
    pooled = np.concatenate([pooled, text.mean(axis=1, keepdims=True, dtype=pooled.dtype)], axis=1)
    hidden, logits = _logits(weights, pooled)
    error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    to_hidden = error[:, None] * weights["out"] * (hidden > 0)
    to_pooled = ((to_hidden @ weights["hidden"].T) * (pooled > 0))[:, :FILTERS]
    # Only the strides that gave a filter's strongest answer, and those after them, take part.
    row, last = np.arange(len(chunks))[:, None], strides.shape[1] - 1
    after = np.minimum(at + 1, last)
    follows = (to_pooled * (at < last))[:, :, None]
    left = np.einsum("bf,bfw->wf", to_pooled, strides[row, at])
    right = np.einsum("bfo,bfw->wf", follows, strides[row, after])
    filters = weights["filters"].T
    to_bytes = np.concatenate([to_pooled[:, :, None] * filters[:FILTERS], follows * filters[FILTERS:]])
    grouped = chunks.reshape(len(chunks), -1, STRIDE)
    of = np.concatenate([grouped[row, at], grouped[row, after]]).reshape(-1)
    to_bytes = to_bytes.reshape(-1, EMBED)
    spread = np.stack([np.bincount(of, to_bytes[:, e], 256) for e in range(EMBED)], axis=1)
    spread[0] = 0
    return {
        "bytes": spread,
        "filters": np.concatenate([left, right], axis=1),
        "bias": to_pooled.sum(axis=0),
        "hidden": pooled.T @ to_hidden,
        "hidden_bias": to_hidden.sum(axis=0),
        "out": hidden.T @ error,
        "out_bias": error.sum(keepdims=True),
    }


def descend(weights: Weights, chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int) -> Weights:
    """``steps`` steps of Adam over seeded batches."""
    rng = np.random.default_rng(seed)
    weights = {k: v.copy() for k, v in weights.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(chunks), BATCH)
        for k, g in gradients(weights, chunks[batch], labels[batch]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            weights[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


def _packed(weights: Weights) -> bytes:
    return b"".join(weights[k].astype(np.float32).tobytes() for k in sorted(weights))


def _unpacked(data: bytes) -> Weights:
    shapes, at, flat = {k: v.shape for k, v in initial_weights().items()}, 0, np.frombuffer(data, np.float32)
    out = {}
    for k in sorted(shapes):
        n = int(np.prod(shapes[k]))
        out[k], at = flat[at : at + n].reshape(shapes[k]), at + n
    return out


def _share_of_training(weights: Weights, round_: int):
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending")])
        chunks = np.frombuffer(b"".join(table["chunk"].to_pylist()), np.uint8).reshape(-1, CHUNK)
        share = table["share"][0].as_py()
        moved = descend(weights, chunks, table["label"].to_numpy().astype(np.float32), STEPS, round_ * SHARES + share)
        return pa.table({"share": pa.array([share], pa.int32()), "weights": pa.array([_packed(moved)], pa.binary())})

    return work


@dataclass(frozen=True)
class Model:
    """The network's weights; ``score`` gives the probability of label 1."""

    weights: Weights

    def score(self, text: str | Column) -> Column:
        weights = self.weights

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(score_texts(weights, [t.encode() if t else b"" for t in texts]))

        return probability(text)


def _cells(weights: Weights, data: bytes) -> np.ndarray:
    """Each filter's strongest answer in every CHUNK_STEP bytes of ``data``, and the share of a
    chunk that they fill."""
    raw = np.frombuffer(data, np.uint8)
    strides = -(-len(raw) // STRIDE)
    padded = np.zeros((strides + 1) * STRIDE, np.uint8)
    padded[: len(raw)] = raw
    answers = _answers(weights, padded)[1][:-1]
    starts = np.arange(0, strides, CHUNK_STEP // STRIDE)
    fill = np.diff(starts, append=strides) * np.float32(STRIDE / CHUNK)
    return np.concatenate([np.maximum.reduceat(answers, starts, axis=0), fill[:, None]], axis=1)


def _overlapped(cells: np.ndarray) -> np.ndarray:
    """Chunks of two neighbouring cells each, so that they overlap by half."""
    if len(cells) < 2:
        return cells
    return np.concatenate([np.maximum(cells[:-1], cells[1:])[:, :-1], cells[:-1, -1:] + cells[1:, -1:]], axis=1)


def score_texts(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """The probability of every text, read whole. An empty text gets that of no answers at all."""
    pooled, first = [], [0]
    for text in texts:
        pieces = [_cells(weights, text[i : i + PIECE_BYTES]) for i in range(0, len(text), PIECE_BYTES)]
        cells = np.concatenate(pieces) if pieces else np.zeros((1, FILTERS + 1), np.float32)
        pooled.append(_overlapped(cells))
        first.append(first[-1] + len(pooled[-1]))
    if not texts:
        return np.empty(0)
    logits = _logits(weights, np.concatenate(pooled))[1].astype(np.float64)
    starts = np.array(first[:-1])
    return _sigmoid(np.add.reduceat(logits, starts) / np.diff(first))


def _chunks(per_text: int):
    """``per_text`` chunks of each text, evenly spread from its start to its end; those of a short
    text coincide, so that every text weighs the same."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, label in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = (text or "").encode()
                starts = np.linspace(0, max(0, len(data) - CHUNK), per_text).astype(int) // STRIDE * STRIDE
                rows += [(f"{key}/{i}", data[s : s + CHUNK].ljust(CHUNK, b"\0"), label) for i, s in enumerate(starts.tolist())]
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            types = [pa.string(), pa.binary(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["place", "chunk", "label"])

    return cut


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 8_000,
    chunks_per_text: int = 4,
) -> Model:
    """A network fitted to labelled documents; ``label`` is 0 or 1, other values are left out.

    ``max_rows`` labelled rows are used, a random choice that is the same on every run, and
    ``chunks_per_text`` chunks of each. Being so few, the labels are broadcast and the documents
    stay in place. Without any labelled text the network keeps its initial weights.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("_k"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_k"), "_k", "label")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("_k"), F.col(text).alias("text")).join(F.broadcast(chosen), "_k")
    chunks = texts.select(F.col("_k").cast("string"), "text", "label").mapInArrow(
        _chunks(chunks_per_text), "place string, chunk binary, label int"
    )
    sample = stored(chunks.withColumn("share", F.pmod(F.xxhash64("place"), F.lit(SHARES)).cast("int")), "quality-chunks")
    weights = initial_weights()
    for round_ in range(ROUNDS):
        moved = sample.groupBy("share").applyInArrow(_share_of_training(weights, round_), "share int, weights binary").collect()
        if not moved:
            break
        each = [_unpacked(r["weights"]) for r in sorted(moved, key=lambda r: r["share"])]
        weights = {k: np.mean([w[k] for w in each], axis=0) for k in weights}
    return Model(weights)


def quality(docs: DataFrame, model: Model, *, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``into``, one row per row. Null texts
    count as empty. A column of that name is replaced."""
    return docs.withColumn(into, model.score(text))
