import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    return subprocess.run([sys.executable, "-m", "strata", *args], capture_output=True, text=True, env=env, timeout=600)


def test_missing_bronze_fails_with_nonzero_exit(tmp_path):
    done = _run("silver", "--input-bronze", str(tmp_path / "absent"), "--output-silver", str(tmp_path / "silver"))
    assert done.returncode != 0
    assert not (tmp_path / "silver" / "trips_cleaned").exists()


def test_bronze_then_silver(tmp_path, sf0001):
    # A zone file made up for the test, in the lookup's CSV layout.
    csv = tmp_path / "zones.csv"
    csv.write_bytes(b'LocationID,Borough,Zone,service_zone\r\n1,"Queens","A","Yellow Zone"\r\n2,"Bronx","B","N/A"\r\n')
    out = tmp_path / "lake"
    b = _run("bronze", "--input-trips", f"{sf0001}/trip_records.parquet", "--input-zones", str(csv),
             "--output-dir", str(out / "bronze"), "--run-date", "2026-05-09")
    assert b.returncode == 0, b.stderr[-2000:]
    assert "data_dictionary\t14" in b.stdout
    s = _run("silver", "--input-bronze", str(out / "bronze"), "--output-silver", str(out / "silver"), "--quarantine")
    assert s.returncode == 0, s.stderr[-2000:]
    kept = int(s.stdout.split("trips_cleaned\t")[1].split()[0])
    rejected = int(s.stdout.split("trips_quarantine\t")[1].split()[0])
    assert kept + rejected == int(b.stdout.split("trips\t")[1].split()[0])
