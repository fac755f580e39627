import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import trips
from strata.operators.profiling import SchemaMismatch, check_schema, compare_schemas
from strata.plans import bronze, maintenance
from strata.schemas import TRIP_SCHEMA
from strata.sources.files import legacy_calendar_dates, read_aligned, read_layer, read_zone_csv
from strata.sinks.parquet import assert_disjoint
from strata.sinks.versions import read_published


def _local(path):
    return path.replace("file:", "")


def test_static_and_dynamic_overwrite(spark, tmp_path):
    hundred = trips(spark, *[{"fare_amount": float(i)} for i in range(100)])
    static, dynamic = str(tmp_path / "static"), str(tmp_path / "dynamic")
    for day in ("2026-05-09", "2026-05-10"):
        bronze.land_trips(hundred, static, day)
        bronze.land_trips(hundred, dynamic, day, overwrite="dynamic")
    assert read_layer(spark, f"{static}/trips").count() == 100
    back = read_layer(spark, f"{dynamic}/trips")
    assert back.count() == 200
    assert sorted(r[0] for r in back.select("day").distinct().collect()) == [9, 10]
    assert os.path.isdir(f"{dynamic}/trips/year=2026/month=05/day=09")
    assert dict(back.dtypes)["month"] == "int"


def test_run_date_clash_fails_before_writing(spark, tmp_path):
    clash = trips(spark, {}).withColumn("Month", F.lit(1))
    with pytest.raises(ValueError):
        bronze.land_trips(clash, str(tmp_path / "b"), "2026-05-09")
    assert not os.path.exists(tmp_path / "b")


def test_repartitioned_landing_writes_one_file_per_task(spark, tmp_path):
    hundred = trips(spark, *[{"fare_amount": float(i)} for i in range(100)])
    bronze.land_trips(hundred, str(tmp_path), "2026-05-09", partitions=4)
    assert len(glob.glob(str(tmp_path / "trips/year=2026/month=05/day=09/*.parquet"))) == 4


def test_zone_csv_edge_cases(spark, tmp_path):
    # A made-up zone file with CRLF ends, quoted N/A, an empty quoted field and a comma inside quotes.
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'LocationID,Borough,Zone,service_zone\r\n1,"N/A","a, b",""\r\n2,"Unknown",,"say ""hi"" "\r\n3," x ","\xc3\xa9",N/A\r\n'
    )
    rows = sorted(tuple(r) for r in read_zone_csv(spark, str(path)).collect())
    assert rows == [(1, "N/A", "a, b", None), (2, "Unknown", None, 'say "hi" '), (3, " x ", "é", "N/A")]
    assert dict(read_zone_csv(spark, str(path)).dtypes)["LocationID"] == "int"


def test_missing_inputs_fail(spark, tmp_path):
    with pytest.raises(Exception):
        bronze.ingest_trips(spark, str(tmp_path / "absent"), str(tmp_path / "out"), "2026-05-09")
    with pytest.raises(Exception):
        bronze.ingest_zones(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))


def test_legacy_calendar_rebase(spark, tmp_path):
    table = pa.table(
        {"k": pa.array([1, 2], pa.int64()), "d": pa.array([dt.date(1000, 1, 1), dt.date(2025, 2, 1)], pa.date32())}
    )
    pq.write_table(table, str(tmp_path / "dates.parquet"))
    got = {r["k"]: (r["written_date"], r["read_date"]) for r in legacy_calendar_dates(spark, str(tmp_path), "k", "d").collect()}
    assert got[1] == (dt.date(1000, 1, 1), dt.date(999, 12, 27))
    assert got[2] == (dt.date(2025, 2, 1), dt.date(2025, 2, 1))


def test_recompress_keeps_rows_and_schema(spark, tmp_path, sf0001):
    src = f"{sf0001}/trip_records.parquet"
    rows, diff, audit = maintenance.recompress(spark, src, str(tmp_path / "snappy"))
    original = spark.read.parquet(src)
    assert rows == original.count()
    assert {r["status"] for r in diff.collect()} == {"same"}
    assert {r["codec"] for r in audit.collect()} == {"SNAPPY"}
    back = spark.read.parquet(str(tmp_path / "snappy"))
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    with pytest.raises(ValueError):
        assert_disjoint(src, src + "/nested")


def test_codec_audit_matches_footers(spark, sf0001):
    src = f"{sf0001}/trip_records.parquet"
    audit = maintenance.codec_audit(spark, src).collect()
    meta = pq.ParquetFile(src).metadata
    want = {
        (g, meta.row_group(g).column(c).path_in_schema, meta.row_group(g).column(c).compression.upper())
        for g in range(meta.num_row_groups)
        for c in range(meta.num_columns)
    }
    assert {(r["row_group"], r["column"], r["codec"]) for r in audit} == want
    assert sum(r["rows"] for r in audit if r["column"] == "VendorID") == meta.num_rows


def test_schema_compare_and_check(spark):
    left = TRIP_SCHEMA
    right = T.StructType(TRIP_SCHEMA.fields + [T.StructField("year", T.IntegerType())])
    rows = {r["name"]: r for r in compare_schemas(spark, left, right).collect()}
    assert rows["year"]["status"] == "only_right" and rows["VendorID"]["status"] == "same"
    assert {r["status"] for r in check_schema(spark, TRIP_SCHEMA, TRIP_SCHEMA).collect()} == {"ok"}
    with pytest.raises(SchemaMismatch):
        check_schema(spark, right, TRIP_SCHEMA)


def test_evolving_layout_aligns_by_name(spark, tmp_path):
    old = trips(spark, {}, {"fare_amount": 9.0}).drop("cbd_congestion_fee")
    new = trips(spark, {"cbd_congestion_fee": 0.75})
    old.write.parquet(str(tmp_path / "t"))
    new.write.mode("append").parquet(str(tmp_path / "t"))
    out = read_aligned(spark, str(tmp_path / "t"), TRIP_SCHEMA)
    assert out.schema == TRIP_SCHEMA
    assert sorted((r["cbd_congestion_fee"] is None) for r in out.collect()) == [False, True, True]
    trips(spark, {}).withColumn("fare_amount", F.lit("x")).write.mode("append").parquet(str(tmp_path / "t"))
    with pytest.raises(Exception):
        read_aligned(spark, str(tmp_path / "t"), TRIP_SCHEMA).collect()


def test_compaction_keeps_rows_and_bounds_files(spark, tmp_path):
    data = trips(spark, *[{"fare_amount": float(i)} for i in range(400)])
    root = str(tmp_path / "b")
    bronze.land_trips(data, root, "2026-05-09", overwrite="version", partitions=8)
    bronze.land_trips(data, root, "2026-05-10", overwrite="version", partitions=8)
    before = sorted(tuple(r) for r in read_published(spark, f"{root}/trips").collect())
    inv = maintenance.compact_partitions(spark, f"{root}/trips", target_bytes=1 << 30)
    after = sorted(tuple(r) for r in read_published(spark, f"{root}/trips").collect())
    assert before == after
    assert {(r["day"], r["files"], r["rows"]) for r in inv.collect()} == {(9, 1, 400), (10, 1, 400)}


def test_compaction_puts_whole_files_together(spark, tmp_path):
    """Rows go from the old files straight to the new ones, without being dealt out anew."""
    root = str(tmp_path / "b")
    bronze.land_trips(trips(spark, *[{"fare_amount": float(i)} for i in range(400)]), root, "2026-05-09", overwrite="version", partitions=6)

    def rows_of_files():
        found = read_published(spark, f"{root}/trips").groupBy(F.input_file_name()).agg(F.collect_set("fare_amount").alias("rows"))
        return [set(r["rows"]) for r in found.collect()]

    old = rows_of_files()
    size = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{root}/trips/data").agg(F.sum("length")).first()[0]
    maintenance.compact_partitions(spark, f"{root}/trips", target_bytes=size // 2 + 1)
    new = rows_of_files()
    assert (len(old), len(new)) == (6, 2) and all(any(o <= n for n in new) for o in old)
