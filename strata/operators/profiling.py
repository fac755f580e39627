"""Shape, schema and summary reports, returned as DataFrames rather than printed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.quantiles import exact_quantiles, nan_safe_percentile_approx

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_COLUMNS = ["measure", "count", "mean", "min", "p25", "p50", "p75", "max"]

SCHEMA_REPORT_TYPE = "position int, name string, type string, nullable boolean"
SCHEMA_COMPARE_TYPE = (
    "name string, left_position int, left_type string, right_position int, right_type string, status string"
)
SCHEMA_CHECK_TYPE = "column string, expected_type string, found_type string, status string"


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (repeats included) and ``columns`` (top-level columns)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def schema_rows(schema: T.StructType) -> list[tuple]:
    return [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(schema.fields)]


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level column: position (from 1), name, lower-case type, nullability."""
    return spark.createDataFrame(schema_rows(df.schema), SCHEMA_REPORT_TYPE)


def compare_schemas(spark: SparkSession, left: T.StructType, right: T.StructType) -> DataFrame:
    """One row per column name in either schema, matched exactly, with a status.

    status is only_left, only_right, type_changed, moved (same type, other
    position) or same. Schemas are metadata, so this runs on the driver.
    """
    lpos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(left.fields)}
    rpos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(right.fields)}
    names = list(lpos) + [n for n in rpos if n not in lpos]
    rows = []
    for n in names:
        lp, lt = lpos.get(n, (None, None))
        rp, rt = rpos.get(n, (None, None))
        if lp is None:
            status = "only_right"
        elif rp is None:
            status = "only_left"
        elif lt != rt:
            status = "type_changed"
        elif lp != rp:
            status = "moved"
        else:
            status = "same"
        rows.append((n, lp, lt, rp, rt, status))
    return spark.createDataFrame(rows, SCHEMA_COMPARE_TYPE)


class SchemaMismatch(ValueError):
    """Raised when a table's columns differ from the expected layout."""


def check_schema(spark: SparkSession, found: T.StructType, expected: T.StructType, *, fail: bool = True) -> DataFrame:
    """Validate ``found`` against ``expected``, matching names ignoring case.

    Returns one row per expected or found column with status ok, missing,
    type_mismatch or unexpected; raises :class:`SchemaMismatch` (when ``fail``) if
    any status is not ok.
    """
    found_by = {f.name.lower(): f for f in found.fields}
    expected_names = {f.name.lower() for f in expected.fields}
    rows = []
    for f in expected.fields:
        g = found_by.get(f.name.lower())
        et = f.dataType.simpleString()
        if g is None:
            rows.append((f.name, et, None, "missing"))
        else:
            gt = g.dataType.simpleString()
            rows.append((f.name, et, gt, "ok" if gt == et else "type_mismatch"))
    for g in found.fields:
        if g.name.lower() not in expected_names:
            rows.append((g.name, None, g.dataType.simpleString(), "unexpected"))
    bad = [r for r in rows if r[3] != "ok"]
    if fail and bad:
        raise SchemaMismatch(f"schema differs from expected: {bad}")
    return spark.createDataFrame(rows, SCHEMA_CHECK_TYPE)


def _long_form(df: DataFrame, measures: list[str]) -> DataFrame:
    """(measure, value) rows, values as double, nulls dropped."""
    stack = "stack({n}, {pairs}) as (measure, value)".format(
        n=len(measures), pairs=", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
    )
    return df.select(F.expr(stack)).where(F.col("value").isNotNull())


def _ordered(df: DataFrame, measures: list[str]) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col("measure"))
    return df.orderBy(pos).select(*SUMMARY_COLUMNS)


def exact_summary(df: DataFrame, measures: list[str]) -> DataFrame:
    """Count, mean, min, exact quartiles and max per measure, one typed row each.

    The measures are unpivoted to (measure, value) and reduced map-side to
    distinct values with multiplicities; quartiles come from a running count
    over those, and the other statistics from the same table. NaN counts as a
    value, ranks above every number and makes the mean NaN. An all-null column
    gives count 0 and nulls elsewhere.
    """
    spark = df.sparkSession
    stats = exact_quantiles(_long_form(df, measures), ["measure"], "value", QUARTILES, with_stats=True)
    names = spark.createDataFrame([(m,) for m in measures], "measure string")
    out = names.join(F.broadcast(stats), "measure", "left").withColumn(
        "count", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    return _ordered(out, measures)


def approx_summary(df: DataFrame, measures: list[str], accuracy: int = 20_000) -> DataFrame:
    """As :func:`exact_summary` with quartiles from mergeable sketches.

    One scan and one global aggregate with no shuffle of the data: each quartile's
    rank error is at most count / ``accuracy``.
    """
    aggs = []
    for m in measures:
        c = F.col(m).cast("double")
        p25, p50, p75 = nan_safe_percentile_approx(m, [0.25, 0.5, 0.75], accuracy)
        aggs.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.min(c).alias("min"),
                p25.cast("double").alias("p25"),
                p50.cast("double").alias("p50"),
                p75.cast("double").alias("p75"),
                F.max(c).alias("max"),
            )
        )
    row = df.agg(F.array(*aggs).alias("s"))
    return row.select(F.inline("s")).select(*SUMMARY_COLUMNS)
