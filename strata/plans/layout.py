"""A table layout in which looking up one zone, or one day, reads few row groups.

Rows are cut into slices of time that hold about as many rows each, and every slice is
ordered by zone. With ``n`` row groups there are about ``sqrt(n)`` slices, so a day lies in
one slice and a zone in one or two row groups of every slice: either lookup reads about
``1 / sqrt(n)`` of the table. Parquet's minimum and maximum of each row group rule out the
rest; Bloom filters on the zone also rule out row groups whose range merely spans it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates
from strata.plans.maintenance import list_data_files
from strata.sources.storage import filesystem_of

# Row groups of a small table; a large one gets as many as its size asks for.
LEAST_ROW_GROUPS = 100
ROWS_PER_GROUP = 1_000_000
# Rows that one task sorts and writes, about; a slice with more of them is written by several tasks.
ROWS_PER_TASK = 2_000_000


def write_clustered(rows: DataFrame, path: str, *, zone: str = "PULocationID", at: str = dates.PICKUP, row_groups: int | None = None) -> int:
    """Write ``rows`` to a new table at ``path`` in the clustered layout; returns the rows written.

    ``row_groups`` is the least number of row groups, or one for each row if there are fewer rows.
    """
    n = rows.count()
    groups = row_groups or max(LEAST_ROW_GROUPS, math.ceil(n / ROWS_PER_GROUP))
    slices = math.ceil(math.sqrt(groups))
    edges = rows.agg(F.percentile_approx(F.col(at), [i / slices for i in range(1, slices)], 10_000).alias("e")).first()["e"] if slices > 1 else []
    # A row's slice is the number of edges it has passed.
    passed = sum(((F.col(at) > F.lit(e)).cast("int") for e in edges or []), F.lit(0))
    order = [F.coalesce(passed, F.lit(0)), F.col(zone), F.col(at)]
    (
        rows.repartitionByRange(max(slices, math.ceil(n / ROWS_PER_TASK)), *order)
        .sortWithinPartitions(*order)
        .write.option("parquet.block.row.count.limit", max(1, n // groups))
        .option(f"parquet.bloom.filter.enabled#{zone}", "true")
        .parquet(path)
    )
    return n


def _ranges(columns: list[str]):
    def whole(value) -> int | None:
        if isinstance(value, dt.datetime):
            return (value.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(days=1)
        return value

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            rows = []
            for path in batch.column(0).to_pylist():
                files, inside = filesystem_of(path)
                with files.open_input_file(inside) as f:
                    meta = pq.ParquetFile(f).metadata
                places = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
                for g in range(meta.num_row_groups):
                    for name in columns:
                        found = meta.row_group(g).column(places[name]).statistics
                        known = found is not None and found.has_min_max
                        rows.append((name, whole(found.min) if known else None, whole(found.max) if known else None))
            parts = list(zip(*rows, strict=True)) or [[]] * 3
            types = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(p, t) for p, t in zip(parts, types, strict=True)], ["column", "least", "most"])

    return read


def lookup_costs(spark: SparkSession, path: str, *, zone: str = "PULocationID", at: str = dates.PICKUP) -> DataFrame:
    """The share of row groups that looking up one zone, or one day, reads: ``lookup``, ``lookups``,
    ``row_groups`` and ``mean_share``.

    Lookups are all zones and days of the table. A row group is read unless its stored range
    rules the value out; one without a range is always read.
    """
    table = spark.read.parquet(path)
    days = F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date"))
    wanted = table.select(F.lit(zone).alias("column"), F.col(zone).cast("bigint").alias("value")).union(table.select(F.lit(at), days.cast("bigint")))
    wanted = wanted.where("value IS NOT NULL").distinct()
    totals = wanted.groupBy("column").agg(F.count(F.lit(1)).alias("lookups"))
    ranges = list_data_files(spark, path).select("path").repartition(spark.sparkContext.defaultParallelism)
    ranges = ranges.mapInArrow(_ranges([zone, at]), "column string, least bigint, most bigint")
    spanned = ranges.where("least IS NOT NULL").select("column", F.explode(F.sequence("least", "most")).alias("value"))
    read = spanned.groupBy("column", "value").count().join(wanted, ["column", "value"]).groupBy("column").agg(F.sum("count").alias("reads"))
    groups = ranges.groupBy("column").agg(F.count(F.lit(1)).alias("row_groups"), F.count_if(F.col("least").isNull()).alias("always"))
    share = (F.coalesce("reads", F.lit(0)) / F.col("lookups") + F.col("always")) / F.col("row_groups")
    name = F.when(F.col("column") == zone, "zone").otherwise("day").alias("lookup")
    return groups.join(totals, "column").join(read, "column", "left").select(name, "lookups", "row_groups", share.alias("mean_share"))
