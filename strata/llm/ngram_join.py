"""Near-duplicate texts: a Jaccard self-join on word n-grams by chosen paths.

Every text is the set of its runs of ``WORDS`` words. A set picks about ``RATE`` of its members
by hash; texts that pick the same member share a bucket, in which they pick again. Where
two sets are similar they keep picking the same members and stay together down
the path; unlike sets part ways. The recursion stops at buckets small enough to compare
by brute force, and independent runs are repeated until a pair at the threshold is missed
with probability ``1 - RECALL`` at most.

1. One pass reads the texts: picks for all runs, and a sketch of 256 bits whose agreement
   estimates similarity. Equal sets are one node from here on.
2. Buckets are counted; large ones are split by further picks, and what can't be split is
   compared in blocks. Comparisons use sketches and hand on a spanning tree of each
   bucket's similar nodes, never its pairs.
3. Nodes so connected form clusters. Inside each, all pairs are compared exactly, in
   blocks: links are counted, and only a spanning tree leaves the task again.

Shuffled rows grow with the texts, not with pairs. A cluster of ``m`` different texts costs
``m ** 2`` comparisons, spread over tiles of bounded size, because each text's exact number
of links is part of the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import stored, unused_name
from strata.llm.words import mix, shingles, words_of

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
RATE = 1.5
# Levels of picks: the first two at once, more only for buckets above BUCKET nodes. All buckets
# of a run share its later picks, so a pair gets only one chance at each of these levels;
# twice as many picks make up for it.
LEVELS = 4
LATER = 2
BUCKET = 2048
# Nodes of a cluster compared in one tile, at most twice.
BLOCK = 384

_BITS = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = (mix(np.arange(1, _BITS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
# An estimate from the sketch lies within three and a half standard errors of the truth.
_MARGIN = 3.5 * 2 * math.sqrt(0.09 / _BITS)


def runs_for(recall: float, similarity: float = SIMILARITY, rate: float = RATE, levels: int = LEVELS) -> int:
    """Independent runs after which a pair of equally large sets at ``similarity`` has
    shared a bucket of the last level with probability ``recall``."""
    common = rate * 2 * similarity / (1 + similarity)
    together = 1.0
    for _ in range(2):
        together = 1 - math.exp(-common * together)
    together *= (1 - math.exp(-common * LATER)) ** (levels - 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _node(members: np.ndarray) -> int | None:
    """The set's own hash, which equal sets share; an empty set has none."""
    n = len(members)
    return int(mix(np.array([mix(members).sum() + np.uint64(n)]))[0].view(np.int64)) if n else None


def _sketch(members: np.ndarray) -> bytes:
    """One bit of the smallest value under each of 256 hash functions."""
    low = np.full(_BITS, np.uint32(0xFFFFFFFF))
    short = (members >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 2048):
        np.minimum(low, (short[a : a + 2048, None] * _FACTORS).min(axis=0), out=low)
    return np.packbits((low * np.uint32(0x85EBCA6B)) >> np.uint32(31)).tobytes()


def _picks(members: np.ndarray, runs: int, rate: float) -> tuple[list[int], list[list[int]]]:
    """Buckets of the second level (their last six bits name the run), and for each run
    the members picked at the third and fourth."""
    limit, later_limit = (np.uint64(min(int(r / len(members) * 2**64), 2**64 - 1)) for r in (rate, rate * LATER))
    seeds = mix(np.arange(1, runs + 1, dtype=np.uint64) * _STEP)
    drawn = mix(members[None, :] ^ seeds[:, None])
    run, at = np.nonzero(drawn <= limit)
    nodes = mix(members[at] + seeds[run])
    second, again = np.nonzero(mix(members[None, :] ^ nodes[:, None]) <= limit)
    paths = mix(members[again] + nodes[second])
    paths = (paths & ~np.uint64(63)) | run[second].astype(np.uint64)
    later: list[list[int]] = []
    for level in (1, 2):
        redrawn = drawn * mix(np.array([level], np.uint64)) ^ seeds[:, None]
        rows, cols = np.nonzero(mix(redrawn) <= later_limit)
        split = np.split(members[cols].view(np.int64), np.searchsorted(rows, np.arange(1, runs)))
        later += [x.tolist() for x in split]
    return np.unique(paths).view(np.int64).tolist(), later


def _profiles(runs: int, rate: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, w in words_of(batch.column(1)):
                nodes, sizes, sketches, paths, later = [], [], [], [], []
                for members in shingles(w, WORDS):
                    n = len(members)
                    nodes.append(_node(members))
                    sizes.append(n)
                    sketches.append(_sketch(members) if n else None)
                    picked = _picks(members, runs, rate) if n else ([], [])
                    paths.append(picked[0])
                    later.append(picked[1])
                longs = pa.list_(pa.int64())
                columns = [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(sketches, pa.binary())]
                columns += [pa.array(paths, longs), pa.array(later, pa.list_(longs))]
                names = ["id", "place", "node", "n", "sketch", "paths", "later"]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, len(w)) for i in (0, 2)), *columns], names)

    return work


def _spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning tree of each component of ``n`` items. ``linked(i, others)`` says which of
    the others item ``i`` is linked to; items already reached are not asked about again."""
    rest, links = np.arange(n), []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = linked(i, rest)
            reached = rest[near].tolist()
            rest = rest[~near]
            links += [(i, j) for j in reached]
            queue += reached
    return links


def _bucket_links(similarity: float):
    most_apart = int(_BITS * (1 - similarity + _MARGIN) / 2)

    def links(node: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> list[tuple[int, int]]:
        def near(i: int, others: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1)
            sizes = np.minimum(n[others], n[i]) >= similarity * np.maximum(n[others], n[i])
            return (apart <= most_apart) & sizes

        return [(node[i], node[j]) for i, j in _spanning_links(len(node), near)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; the last bucket of a batch waits for the next one."""
        held = None
        for table, last in _with_last(batches):
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            bucket = table["bucket"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.empty(0, int)
            done = len(bucket) if last or not len(bucket) else int(starts[-1])
            held = table.slice(done)
            node, n = table["node"].to_numpy(), table["n"].to_numpy()
            sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, _BITS // 64)
            ends = np.append(starts[1:], len(bucket))
            found: list[tuple[int, int]] = []
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                if a < done and b - a > 1:
                    found += links(node[a:b], n[a:b], sketch[a:b])
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return work


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Each batch as a table, with whether it is the last one."""
    before = None
    for batch in batches:
        if before is not None:
            yield pa.Table.from_batches([before]), False
        before = batch
    if before is not None:
        yield pa.Table.from_batches([before]), True


def _child(bucket: Column, pick: Column) -> Column:
    """The bucket below ``bucket`` that ``pick`` leads to, of the same run."""
    return F.xxhash64(bucket, pick).bitwiseAND(F.lit(~63)).bitwiseOR(bucket.bitwiseAND(F.lit(63)))


def _buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """(bucket, node) for all buckets to compare, none of more than about ``BUCKET`` nodes."""
    level = nodes.select("node", F.explode("paths").alias("bucket"))
    ready = []
    for depth in range(2, LEVELS + 1):
        sizes = level.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        level = stored(level.join(sizes, "bucket"), "buckets")
        ready.append(level.where(F.col("size") <= BUCKET).select("bucket", "node"))
        level = level.where(F.col("size") > BUCKET)
        if depth == LEVELS or level.isEmpty():
            break
        picks = F.get("later", F.col("bucket").bitwiseAND(F.lit(63)).cast("int") + runs * (depth - 2))
        level = level.join(nodes.select("node", "later"), "node").select(
            "node", "bucket", F.explode(picks).alias("pick")
        ).select("node", _child(F.col("bucket"), F.col("pick")).alias("bucket"))
    if "size" in level.columns:
        ready.append(_in_blocks(level, "bucket", "node", BUCKET // 2).select(F.xxhash64("bucket", "low", "high").alias("bucket"), "node"))
    out = ready[0]
    for more in ready[1:]:
        out = out.unionByName(more)
    return out


def _in_blocks(rows: DataFrame, group: str, item: str, block: int) -> DataFrame:
    """Deal each group's rows (``size`` of them) to blocks, and repeat every row for each
    pair of blocks (``low`` <= ``high``) that has its own: all pairs of rows meet."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64(item), blocks).cast("int")
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by the bytes of its set. Other texts that share the key of the
    node's text are left out."""
    for batch in batches:
        names = [n for n in batch.schema.names if n != "text"]
        for at, w in words_of(batch.column("text")):
            found = list(shingles(w, WORDS))
            rows = [batch.column(n).slice(at, len(w)) for n in names]
            own = [_node(m) == node for m, node in zip(found, rows[names.index("node")].to_pylist(), strict=True)]
            sets = pa.array([m.tobytes() for m in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows, sets], [*names, "members"]).filter(pa.array(own))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    order = np.argsort(column[shared], kind="stable")
    owner, column = owner[shared][order], column[shared][order]
    _, column = np.unique(column, return_inverse=True)
    out = np.zeros((len(sets), len(sets)), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + 4096, 4096))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[owner[a:b], column[a:b] % 4096] = 1
            out += holds @ holds.T
    return out


def _compare(similarity: float):
    def work(table: pa.Table) -> pa.Table:
        """Links of each node in a tile, and a spanning tree of them."""
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        own, copies = table["own"].to_numpy()[first], table["copies"].to_numpy()[first]
        raw = table["members"].to_pylist()
        sets = [np.frombuffer(raw[i], np.uint64) for i in first]
        size = np.array([len(s) for s in sets], np.float32)
        common = _common(sets)
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        tree = _spanning_links(len(node), lambda i, others: linked[i, others])
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= own[:, None] != own[None, :]  # pairs inside a block are counted in its own tile
        links = linked @ copies
        a = np.concatenate([node, node[[i for i, _ in tree]] if tree else np.empty(0, np.int64)])
        b = np.concatenate([node, node[[j for _, j in tree]] if tree else np.empty(0, np.int64)])
        return pa.table({"a": a, "b": b, "links": np.concatenate([links, np.zeros(len(tree), np.int64)])})

    return work


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _classes(docs: DataFrame, key: str, text: str, similarity: float, recall: float) -> DataFrame:
    """Every row's ``id`` and text hash (``place``) with its class (``component``, null for a text
    without words), ``class_id``, ``class_size`` and ``links``."""
    runs = runs_for(recall, similarity)
    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), _text_hash(F.col(text)).alias("place"))
    profiles = stored(
        read.mapInArrow(
            _profiles(runs, RATE),
            f"id {kind}, place bigint, node bigint, n int, sketch binary, paths array<bigint>, later array<array<bigint>>",
        ),
        "profiles",
    )
    worded = profiles.where("node IS NOT NULL")
    nodes = stored(
        worded.groupBy("node").agg(
            F.min("id").alias("id"), F.min("place").alias("place"), F.count(F.lit(1)).alias("copies"),
            *(F.first(c).alias(c) for c in ("n", "sketch", "paths", "later")),
        ),
        "nodes",
    )
    buckets = _buckets(nodes, runs).join(nodes.select("node", "n", "sketch"), "node").select("bucket", "node", "n", "sketch")
    close = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(similarity), "a bigint, b bigint")
    clusters = connected_components(close)

    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # A node's text is read again by its smallest key, or by its hash where no row of it has a key.
    address = F.when(F.col("id").isNotNull(), F.xxhash64("id")).otherwise(F.col("place")).alias("address")
    texts = read.where("id IS NOT NULL").unionByName(read.where("id IS NULL").dropDuplicates(["text"])).select(address, "text")
    grouped = clusters.join(sizes, "component").join(nodes.select("node", address, "copies"), "node")
    sets = grouped.join(texts, "address").select("component", "node", "copies", "size", "text").mapInArrow(
        _members, "component bigint, node bigint, copies bigint, size bigint, members binary"
    )
    tiles = _in_blocks(sets, "component", "node", BLOCK).select("component", "low", "high", "own", "node", "copies", "members")
    compared = stored(
        tiles.groupBy("component", "low", "high").applyInArrow(_compare(similarity), "a bigint, b bigint, links bigint"), "compared"
    )
    counted = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(compared.where("a <> b"))

    found = (
        nodes.select("node", "id", "copies")
        .join(joined, "node", "left")
        .join(counted, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = found.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
    found = found.join(classes, "component").select(
        "node", "component", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    alone = {"class_id": F.coalesce("class_id", "id"), "class_size": F.coalesce("class_size", F.lit(1)), "links": F.coalesce("links", F.lit(0))}
    return profiles.select("id", "place", "node").join(found, "node", "left").withColumns(alone).drop("node")


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``class_id`` (the smallest key it is connected to by
    links), ``class_size`` and ``links`` (other texts, copies included, with a Jaccard
    similarity of ``similarity`` or more).

    A text of fewer than five words is one run of all its words. Texts without any,
    empty and null ones too, have no links and are classes of their own. Rows that
    share a key and a text are copies of each other. Null keys are no smaller than others; a
    class in which every key is null has a null ``class_id``.
    """
    return _classes(docs, key, text, similarity, recall).select(F.col("id").alias(key), "class_id", "class_size", "links")


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """``docs`` with one row of each class, that with the smallest key; null keys come last.

    A row is known by its key and text together, so near copies that share a key, or have none,
    are told apart. Texts without words all stay.
    """
    first = F.struct(F.col("id").isNull().alias("last"), "id", "place")
    found = stored(_classes(docs, key, text, similarity, recall).where("class_size > 1").select("component", "id", "place"), "near-copies")
    stays = found.groupBy("component").agg(F.min(first).alias("first")).withColumnRenamed("component", "of")
    rows = found.groupBy("component", "id", "place").agg(F.count(F.lit(1)).alias("rows")).join(stays, F.col("component") == F.col("of"))
    judged = stored(rows.select(F.col("id").alias("_id"), F.col("place").alias("_place"), "rows", first.eqNullSafe(F.col("first")).alias("kept")), "judged")
    same = F.col(key).eqNullSafe(F.col("_id")) & (_text_hash(F.col(text)) == F.col("_place"))
    twice = judged.where("kept AND rows > 1")
    if twice.isEmpty():
        return docs.join(judged.where("NOT kept"), same, "left_anti")
    once = unused_name(docs, "_place_")
    repeated = docs.join(twice, same, "left_semi").withColumn(once, _text_hash(F.col(text))).dropDuplicates([key, once]).drop(once)
    return docs.join(judged.where("NOT kept OR rows > 1"), same, "left_anti").unionByName(repeated)
