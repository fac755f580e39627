"""Clustered tables read few row groups for a lookup; similar names are found as by comparing all pairs."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq

from helpers import trips
from strata.operators.names import similar_names
from strata.operators.table_diff import assert_same_rows
from strata.plans import layout
from strata.plans.layout import lookup_costs, write_clustered


def test_a_lookup_reads_few_row_groups(spark, tmp_path):
    rng = random.Random(1)
    start, path = dt.datetime(2025, 1, 1), str(tmp_path / "clustered")
    changes = [
        {"PULocationID": rng.choice([132] * 9 + [None] + list(range(1, 90))), "tpep_pickup_datetime": start + dt.timedelta(minutes=rng.randrange(300 * 1440))}
        for _ in range(4000)
    ]
    data = trips(spark, *changes, {"tpep_pickup_datetime": dt.datetime(2009, 1, 1)})
    assert write_clustered(data, path, row_groups=64) == 4001
    assert_same_rows(data, spark.read.parquet(path))
    got = {r["lookup"]: r for r in lookup_costs(spark, path).collect()}
    groups = [(f.metadata.row_group(g), f.schema_arrow.names) for f in map(pq.ParquetFile, glob.glob(f"{path}/*.parquet")) for g in range(f.metadata.num_row_groups)]
    assert len(groups) >= 64 and {r["row_groups"] for r in got.values()} == {len(groups)}
    for lookup, column, values in (
        ("zone", "PULocationID", {c.get("PULocationID", 1) for c in changes} - {None} | {1}),
        ("day", "tpep_pickup_datetime", {c["tpep_pickup_datetime"].date() for c in changes} | {dt.date(2009, 1, 1)}),
    ):
        stats = [g.column(names.index(column)).statistics for g, names in groups]
        cut = (lambda v: v.date()) if lookup == "day" else (lambda v: v)
        reads = sum(not s.has_min_max or cut(s.min) <= v <= cut(s.max) for v in values for s in stats)
        assert got[lookup]["lookups"] == len(values)
        assert abs(got[lookup]["mean_share"] - reads / len(values) / len(groups)) < 1e-9 and got[lookup]["mean_share"] < 0.3
    write_clustered(data.limit(5), f"{path}-small")
    assert {r["row_groups"] for r in lookup_costs(spark, f"{path}-small").collect()} == {5}


def test_a_large_slice_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 200)
    start, path = dt.datetime(2025, 1, 1), str(tmp_path / "clustered")
    data = trips(spark, *[{"PULocationID": i % 97, "tpep_pickup_datetime": start + dt.timedelta(hours=i)} for i in range(4000)])
    write_clustered(data, path, row_groups=16)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/*.parquet")]
    assert sum(sizes) == 4000 and max(sizes) < 500
    assert all(r["mean_share"] < 0.35 for r in lookup_costs(spark, path).collect())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = ["", "  ", None, "a", "Éa", "Old  Town", "old town ", "Old Town/North", "x" * 150, "x" * 149 + "y"]
    names += ["".join(rng.choice("abé ") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    rows = [(rng.choice([None, *range(40)]), n) for n in names * 2]
    got = similar_names(spark.createDataFrame(rows, "id bigint, name string"), key="id", name="name").collect()
    want = set()
    known = {(i, n, " ".join(n.split()).lower()) for i, n in rows if i is not None and n and n.strip()}
    for i, n, a in known:
        for j, m, b in known:
            if i < j and n != m and edits(a, b) <= 2:
                want.add((i, n, j, m, edits(a, b)))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50
