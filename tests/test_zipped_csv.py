"""Trip files that arrive as CSV inside ZIP archives. The lines are made up for the test."""

import zipfile

import pytest

from strata.plans import bronze
from strata.schemas import TRIP_COLUMNS
from strata.sources.files import read_layer

GOOD = "1,2025-03-04 08:30:00.000001,2025-03-04 08:45:00,1,NaN,1,N,1,2,1,12.1,0,0.5,3,0,1,18.0,2.5,0,0"


def test_good_lines_land_and_bad_ones_are_set_aside(spark, tmp_path):
    folder, root, header = tmp_path / "in", str(tmp_path / "bronze"), ",".join(TRIP_COLUMNS)
    folder.mkdir()
    with zipfile.ZipFile(folder / "a.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("2025-03.csv", "\n".join([header, GOOD, GOOD, "1,2,3", GOOD.replace("18.0", "x"), GOOD.replace("N,1,2", '"",,2')]))
        archive.writestr("2025-04.csv", header + "\n" + GOOD + "\n")
        archive.writestr("notes.txt", "not a trip file")
    with zipfile.ZipFile(folder / "b.zip", "w") as archive:  # columns in another order
        archive.writestr("2025-05.csv", "\n".join(",".join(reversed(line.split(","))) for line in (header, GOOD)))
        archive.writestr("2025-06.csv", header + "\n")
    for _ in range(2):  # a rerun lands nothing twice
        report = bronze.ingest_zipped_csv(spark, str(folder), root, "2026-05-09")
        assert {tuple(r) for r in report.collect()} == {("2025-03.csv", 3, 2), ("2025-04.csv", 1, 0), ("2025-05.csv", 1, 0)}
    landed = read_layer(spark, f"{root}/trips").collect()
    assert len(landed) == 5 and all(r["tpep_pickup_datetime"].microsecond == 1 and r["trip_distance"] != r["trip_distance"] for r in landed)
    assert [(r["store_and_fwd_flag"], r["PULocationID"]) for r in landed if r["store_and_fwd_flag"] != "N"] == [("", None)]
    bad = {r["line"] for r in spark.read.parquet(f"{root}/trips_unreadable").collect()}
    assert "1,2,3" in bad and any(",x," in line for line in bad) and len(bad) == 2


def test_a_damaged_archive_fails_the_job(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("2025-03.csv", ",".join(TRIP_COLUMNS) + "\n" + GOOD)
    data = bytearray((tmp_path / "a.zip").read_bytes())
    data[data.index(b"NaN")] = ord("0")
    (tmp_path / "a.zip").write_bytes(data)
    with pytest.raises(Exception, match="CRC"):
        bronze.ingest_zipped_csv(spark, str(tmp_path), str(tmp_path / "bronze"), "2026-05-09")
