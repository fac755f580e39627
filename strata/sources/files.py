"""Parquet, partitioned-Parquet, CSV and literal sources.

All options are per read, so two jobs on one session never disturb each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import CODE_DICTIONARY, DICTIONARY_SCHEMA


def read_parquet(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType | None = None,
    legacy_calendar: bool = False,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory with its stored schema.

    ``legacy_calendar`` rebases dates and timestamps written by old hybrid
    Julian/Gregorian writers (``datetimeRebaseMode``/``int96RebaseMode`` = LEGACY);
    it is opt-in and affects only this read. ``merge_schema`` unions the column sets
    of files that differ, matching columns by name.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if legacy_calendar:
        reader = reader.option("datetimeRebaseMode", "LEGACY").option("int96RebaseMode", "LEGACY")
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a ``key=value`` partitioned table; partition keys become trailing columns.

    Zero-padded directory values such as ``month=05`` read back as integers.
    Pass ``schema`` for a table that may hold no files yet.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_zone_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the zone lookup CSV: header line, quoted text, doubled inner quotes, CRLF ends.

    Types are inferred unless ``schema`` is given. Texts such as ``N/A`` and
    ``Unknown`` stay text; an empty field, quoted or not, reads as null. Leading and
    trailing blanks are kept.
    """
    reader = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def code_dictionary(spark: SparkSession) -> DataFrame:
    """The fixed code dictionary as a 14-row DataFrame (category, code, description)."""
    return spark.createDataFrame(CODE_DICTIONARY, DICTIONARY_SCHEMA)


def legacy_calendar_dates(spark: SparkSession, path: str, key: str, date_col: str) -> DataFrame:
    """Each row's date as written and as a legacy hybrid-calendar reader sees it.

    ``written_date`` reads the file in CORRECTED mode (the proleptic Gregorian
    value stored); ``read_date`` reads it with the LEGACY rebase, which labels an
    ancient day by its Julian-calendar date. Both reads set the mode per read.
    """
    corrected = spark.read.option("datetimeRebaseMode", "CORRECTED").parquet(path)
    legacy = read_parquet(spark, path, legacy_calendar=True)
    return corrected.select(key, F.col(date_col).alias("written_date")).join(
        legacy.select(key, F.col(date_col).alias("read_date")), key, "left"
    )


def read_aligned(spark: SparkSession, path: str, expected: T.StructType) -> DataFrame:
    """Read Parquet files whose column sets differ, aligned by name to ``expected``.

    File schemas are merged by column name; a column missing from a file reads as
    null. A column whose merged type differs from the expected type, or a column
    the layout does not know, fails the read instead of being cast.
    """
    from strata.operators.profiling import SchemaMismatch

    merged = read_parquet(spark, path, merge_schema=True)
    found = {f.name: f.dataType for f in merged.schema.fields}
    wrong = [(n, t.simpleString()) for n, t in found.items() if n not in expected.fieldNames()]
    wrong += [
        (f.name, found[f.name].simpleString())
        for f in expected.fields
        if f.name in found and found[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"columns of unexpected type or name: {wrong}")
    return merged.select(
        *[(F.col(f.name) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name) for f in expected.fields]
    )
