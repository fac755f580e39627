"""Table maintenance: recompression, codec audit, partition inventory and compaction.

Footers are read by executors: the list of data files is a DataFrame (one row
per file, from the ``binaryFile`` source selecting only the path and size, so
file contents are never loaded), and ``mapInArrow`` opens each footer where the
task runs. Nothing is read on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.operators.profiling import compare_schemas
from strata.operators.table_diff import assert_same_rows
from strata.sinks.parquet import assert_disjoint, write_table
from strata.sinks.versions import Draft, read_published
from strata.sources.files import read_parquet
from strata.sources.storage import filesystem_of

CODEC_AUDIT_TYPE = "file string, row_group int, column string, codec string, rows bigint"
FOOTER_TYPE = "path string, row_group int, column string, codec string, rows bigint, bytes bigint"

# Partitions that compaction rewrites side by side; small ones keep a single task busy each.
PARTITIONS_AT_ONCE = 16


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of every Parquet data file below ``root``; contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    return files


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each file path, one row per row group and leaf column with its codec."""
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    out_cols = ["path", "row_group", "column", "codec", "rows", "bytes"]
    for batch in batches:
        rows = {c: [] for c in out_cols}
        for path in batch.column(0).to_pylist():
            fs, p = filesystem_of(path)
            with fs.open_input_file(p) as f:
                meta = pq.ParquetFile(f).metadata
                for g in range(meta.num_row_groups):
                    rg = meta.row_group(g)
                    for c in range(rg.num_columns):
                        col = rg.column(c)
                        rows["path"].append(path)
                        rows["row_group"].append(g)
                        rows["column"].append(col.path_in_schema)
                        rows["codec"].append(str(col.compression).upper())
                        rows["rows"].append(rg.num_rows)
                        rows["bytes"].append(col.total_compressed_size)
        yield pa.RecordBatch.from_pydict(
            rows,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("row_group", pa.int32()),
                    ("column", pa.string()),
                    ("codec", pa.string()),
                    ("rows", pa.int64()),
                    ("bytes", pa.int64()),
                ]
            ),
        )


def column_chunks(spark: SparkSession, root: str) -> DataFrame:
    """One row per file, row group and leaf column of the dataset at ``root``."""
    return list_data_files(spark, root).select("path").mapInArrow(_read_footers, FOOTER_TYPE)


def codec_audit(spark: SparkSession, root: str) -> DataFrame:
    """Compression codec of every column chunk of every row group of every file."""
    chunks = column_chunks(spark, root)
    return chunks.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "row_group", "column", "codec", "rows"
    )


def recompress(
    spark: SparkSession, source: str, destination: str, *, compression: str = "snappy"
) -> tuple[int, DataFrame, DataFrame]:
    """Rewrite the Parquet dataset at ``source`` as ``compression`` Parquet at ``destination``.

    Rows are kept as a multiset (NaN and nulls kept), which a comparison of both datasets
    proves; dictionary encoding and statistics stay on. Returns the rows converted, the
    schema comparison of input and output (mismatches are rows, not warnings) and
    the codec audit of the written files. Fails on a missing input and on rows that differ.
    """
    assert_disjoint(source, destination)
    src = read_parquet(spark, source)
    rows = write_table(src, destination, compression=compression)
    out = read_parquet(spark, destination)
    assert_same_rows(src, out)
    return rows, compare_schemas(spark, src.schema, out.schema), codec_audit(spark, destination)


def partition_inventory(spark: SparkSession, table: str) -> DataFrame:
    """One row per (year, month, day) partition: rows, data files and their bytes.

    Rows come from a count over the table (Parquet answers it from footers);
    files and bytes from the file listing.
    """
    keys = ["year", "month", "day"]
    data = spark.read.parquet(table)
    rows = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    files = list_data_files(spark, table)
    for k in keys:
        files = files.withColumn(k, F.regexp_extract("path", f"/{k}=([^/]+)/", 1).cast("int"))
    per_files = files.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("files"), F.sum("length").alias("bytes"))
    return rows.join(per_files, keys, "full").select(
        *keys,
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("files", F.lit(0)).cast("int").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def compact_partitions(
    spark: SparkSession,
    table: str,
    *,
    target_bytes: int = 128 * 1024 * 1024,
    keys: tuple[str, ...] = ("year", "month", "day"),
) -> DataFrame:
    """Rewrite the partitions of the published ``table`` that have more than one file per ``target_bytes``.

    The compacted partitions are published together as the next version (``sinks.versions``),
    so readers see every partition as it was before or after; partitions that are already
    compact keep their files. Returns ``keys``, ``rows``, ``files`` and ``bytes`` after compaction.
    """

    def inventory(data: DataFrame) -> DataFrame:
        files = data.groupBy(*keys, "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
        return files.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))

    version = Draft(spark, table)
    data = version.read(as_text=keys)
    fewest = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int")
    loose = inventory(data).withColumn("_files", fewest).where(F.col("files") > F.col("_files")).collect()

    def rewrite(partition: Row) -> None:
        # The partition's own files are read side by side, as many to a task as a new file takes,
        # so that no row is shuffled; constant keys save the writer from sorting by them.
        values = {k: F.lit(partition[k]).cast("string") for k in keys}
        rows = data.where(reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(v) for k, v in values.items()]))
        packed = rows.coalesce(partition["_files"]).withColumns(values)
        version.write(packed, partition_by=keys, replaces=[tuple(partition[: len(keys)])])

    if loose:
        with ThreadPoolExecutor(PARTITIONS_AT_ONCE) as pool:
            list(pool.map(rewrite, loose))
        version.publish()
    return inventory(read_published(spark, table))
