"""Parquet writers with per-write options and a row count taken during the write."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _norm(path: str) -> str:
    if "://" in path:
        scheme, rest = path.split("://", 1)
        return scheme + "://" + os.path.normpath(rest)
    return os.path.normpath(os.path.abspath(path))


def assert_disjoint(source: str, destination: str) -> None:
    """Refuse a destination that equals or nests with the source: overwriting the
    folder being read would delete the input before it is read."""
    s, d = _norm(source), _norm(destination)
    if s == d or d.startswith(s + os.sep) or s.startswith(d + os.sep):
        raise ValueError(f"destination {destination!r} overlaps source {source!r}")


def empty_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], values: list[tuple]) -> None:
    """Overwrite existing partitions of the table at ``path`` with no rows of ``df``'s schema."""
    for value in values:
        names = ["__HIVE_DEFAULT_PARTITION__" if v is None else v for v in value]
        folder = "/".join([path, *(f"{k}={n}" for k, n in zip(partition_by, names, strict=True))])
        try:
            df.sparkSession.read.parquet(folder)
        except AnalysisException:  # never written
            continue
        df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | tuple[str, ...] = (),
    overwrite: str = "static",
    mode: str = "overwrite",
    compression: str = "snappy",
    dictionary: bool = True,
    statistics: bool = True,
    max_records_per_file: int | None = None,
    partition_values: list[tuple] | None = None,
) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    ``overwrite`` is ``"static"`` (replace the whole table, Spark's default) or
    ``"dynamic"`` (replace only the partitions present in ``df``). The count is
    read back from the committed files (Parquet answers it from its footers); a
    dynamic overwrite counts only the partitions it replaced. Pass
    ``partition_values`` (tuples in ``partition_by`` order, as written in folder
    names) to name the partitions that ``df`` replaces: those it has no rows for
    are emptied, which a dynamic overwrite alone would leave as they were.
    """
    if overwrite not in ("static", "dynamic"):
        raise ValueError("overwrite must be 'static' or 'dynamic'")
    spark = df.sparkSession
    touched = None
    if partition_by and (overwrite == "dynamic" or mode != "overwrite"):
        # The partitions this write will replace or add, taken before the write.
        touched = partition_values if partition_values is not None else df.select(*partition_by).distinct().collect()
    appended = df.count() if mode == "append" and not partition_by else None
    writer = (
        df.write.mode(mode)
        .option("compression", compression)
        .option("parquet.enable.dictionary", str(dictionary).lower())
        .option("parquet.column.statistics.enabled", str(statistics).lower())
        .option("partitionOverwriteMode", overwrite)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if overwrite == "dynamic" and partition_values is not None:
        present = df.select(*[F.col(k).cast("string") for k in partition_by]).distinct().collect()
        filled = {tuple(r) for r in present}
        missing = [v for v in partition_values if tuple(None if x is None else str(x) for x in v) not in filled]
        empty_partitions(df, path, partition_by, missing)
    if appended is not None:
        return appended
    if touched is None:
        # A partitioned table without rows has no files to take a schema from.
        return spark.read.schema(df.schema).parquet(path).count()
    if not touched:
        return 0
    # Read partition values as the text of their directory names, as written.
    text_keys = T.StructType(
        [f for f in df.schema.fields if f.name not in partition_by]
        + [T.StructField(k, T.StringType()) for k in partition_by]
    )
    written = spark.read.schema(text_keys).option("basePath", path).parquet(path)
    cond = F.lit(False)
    for row in touched:
        match = F.lit(True)
        for k, v in zip(partition_by, row):
            match = match & F.col(k).eqNullSafe(F.lit(None if v is None else str(v)))
        cond = cond | match
    return written.where(cond).count()
