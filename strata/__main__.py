"""Command line for the layer jobs, for ``spark-submit`` or ``python -m strata``.

Every job raises on failure, so the process exits non-zero; success prints one
line per written table with its row count.

    python -m strata bronze --input-trips raw/trips.parquet --input-zones raw/zones.csv --output-dir lake/bronze [--run-date 2026-05-09] [--partitions 4]
    python -m strata silver --input-bronze lake/bronze --output-silver lake/silver [--quarantine] [--by-service-month]
    python -m strata gold --input-silver lake/silver/trips_cleaned --output-gold lake/gold [--marts a,b]
    python -m strata profile --input raw/trips.parquet [--exact]
    python -m strata recompress --input raw/trips --output raw/trips_snappy
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description="Bronze, Silver and maintenance jobs")
    p.add_argument("--shared-dir", help="folder all executors reach, for intermediate tables (spark.checkpoint.dir)")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bronze", help="land trips, zones and the code dictionary under one run date")
    b.add_argument("--input-trips", required=True)
    b.add_argument("--input-zones", required=True)
    b.add_argument("--output-dir", required=True)
    b.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    b.add_argument("--partitions", type=int, default=None)
    b.add_argument("--dynamic", action="store_true", help="replace only the run date's partitions")
    b.add_argument("--legacy-calendar", action="store_true", help="read ancient dates in the hybrid calendar")
    s = sub.add_parser("silver", help="clean, enrich and decode Bronze trips into Silver")
    s.add_argument("--input-bronze", required=True)
    s.add_argument("--output-silver", required=True)
    s.add_argument("--quarantine", action="store_true", help="also write rejected rows beside Silver")
    s.add_argument("--by-service-month", action="store_true", help="lay Silver out in pickup_month= folders")
    w = sub.add_parser("run", help="build and reconcile Bronze, Silver and daily revenue in one run")
    w.add_argument("--input-trips", required=True)
    w.add_argument("--input-zones", required=True)
    w.add_argument("--output-dir", required=True)
    w.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    g = sub.add_parser("gold", help="build the Gold marts from Silver")
    g.add_argument("--input-silver", required=True, help="the Silver trips table")
    g.add_argument("--output-gold", required=True)
    g.add_argument("--marts", default=None, help="comma-separated mart names (default: all)")
    f = sub.add_parser("profile", help="shape, schema, preview and summary of a trip table")
    f.add_argument("--input", required=True)
    f.add_argument("--exact", action="store_true")
    r = sub.add_parser("recompress", help="rewrite a Parquet dataset as Snappy and audit it")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"strata-{args.job}")
    if args.shared_dir:
        builder = builder.config("spark.checkpoint.dir", args.shared_dir)
    spark = builder.getOrCreate()
    try:
        if args.job == "bronze":
            from strata.plans import bronze

            day = args.run_date or dt.date.today()
            overwrite = "dynamic" if args.dynamic else "static"
            trips = bronze.ingest_trips(
                spark, args.input_trips, args.output_dir, day, overwrite=overwrite, partitions=args.partitions,
                legacy_calendar=args.legacy_calendar,
            )
            zones = bronze.ingest_zones(spark, args.input_zones, args.output_dir)
            codes = bronze.publish_dictionary(spark, args.output_dir, day, overwrite=overwrite)
            print(f"trips\t{trips}\nzones\t{zones}\ndata_dictionary\t{codes}")
        elif args.job == "silver":
            from strata.plans import silver

            if args.quarantine:
                kept, rejected = silver.silver_with_quarantine(spark, args.input_bronze, args.output_silver)
                print(f"trips_cleaned\t{kept}\ntrips_quarantine\t{rejected}")
            else:
                rows = silver.silver_run(
                    spark, args.input_bronze, args.output_silver, by_service_month=args.by_service_month
                )
                print(f"trips_cleaned\t{rows}")
        elif args.job == "run":
            from strata.plans.full_run import build_warehouse

            build_warehouse(spark, args.input_trips, args.input_zones, args.output_dir, args.run_date).show()
        elif args.job == "gold":
            from strata.plans import gold

            names = args.marts.split(",") if args.marts else None
            for row in gold.gold_run(spark, args.input_silver, args.output_gold, names).collect():
                print(f"{row['table']}\t{row['rows']}")
        elif args.job == "profile":
            from strata.plans.profile import profile_trips
            from strata.sources.files import read_parquet

            prof = profile_trips(spark, read_parquet(spark, args.input), exact=args.exact)
            prof.shape.show()
            prof.schema.show(100, truncate=False)
            prof.preview.show()
            prof.summary.show(truncate=False)
        elif args.job == "recompress":
            from strata.plans.maintenance import recompress

            rows, diff, audit = recompress(spark, args.input, args.output)
            print(f"rows\t{rows}")
            diff.where("status <> 'same'").show(truncate=False)
            audit.groupBy("codec").count().show()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
