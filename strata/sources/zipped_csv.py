"""CSV files inside ZIP archives, as a Spark data source.

Each file of each archive is one partition, so the files of an archive are read in parallel.
Values come as text, exactly as they stand in the file: an empty field is null and a quoted
empty one is an empty text. Spark converts them to their types afterwards, which lets a single bad
value set its line aside instead of failing the file. Only the columns of the given schema are
read. A damaged archive fails the job.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.sources.storage import filesystem_of

SOURCE_FILE = "source_file"
UNREADABLE = "unreadable_line"


@dataclass
class Member(InputPartition):
    archive: str
    name: str


class ZippedCsvReader(DataSourceReader):
    def __init__(self, columns: list[str], folder: str):
        self.columns, self.folder = columns, folder

    def partitions(self) -> list[Member]:
        """All CSV files of the folder's archives, from the directory at the end of each archive."""
        from pyarrow.fs import FileSelector

        fs, base = filesystem_of(self.folder)
        found = []
        for info in sorted(fs.get_file_info(FileSelector(base, recursive=True)), key=lambda i: i.path):
            if info.is_file and info.path.lower().endswith(".zip"):
                with fs.open_input_file(info.path) as f, zipfile.ZipFile(f) as archive:
                    found += [Member(info.path, name) for name in archive.namelist() if name.lower().endswith(".csv")]
        return found

    def read(self, member: Member) -> Iterator[pa.RecordBatch]:
        from pyarrow import csv

        unreadable = []

        def set_aside(row) -> str:
            unreadable.append(row.text)
            return "skip"

        wanted = [c for c in self.columns if c not in (SOURCE_FILE, UNREADABLE)]
        as_text = csv.ConvertOptions(
            column_types=dict.fromkeys(wanted, pa.string()), include_columns=wanted, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
        )

        def batch(columns: dict[str, pa.Array], n: int, lines: list | None = None) -> pa.RecordBatch:
            extra = {SOURCE_FILE: pa.array([member.name] * n, pa.string()), UNREADABLE: pa.array(lines or [None] * n, pa.string())}
            all_columns = {c: pa.nulls(n, pa.string()) for c in wanted} | columns | extra
            return pa.RecordBatch.from_arrays([all_columns[c] for c in self.columns], self.columns)

        fs, _ = filesystem_of(self.folder)
        with fs.open_input_file(member.archive) as f, zipfile.ZipFile(f) as archive, archive.open(member.name) as lines:
            with csv.open_csv(lines, parse_options=csv.ParseOptions(invalid_row_handler=set_aside), convert_options=as_text) as rows:
                for found in rows:
                    yield batch(dict(zip(wanted, found.columns, strict=True)), found.num_rows)
        if unreadable:
            yield batch({}, len(unreadable), unreadable)


class ZippedCsv(DataSource):
    """``spark.read.format("zipped_csv").schema(...).load(folder)``; every column is text."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def schema(self) -> T.StructType:
        raise ValueError("zipped_csv needs an explicit schema")

    def reader(self, schema: T.StructType) -> ZippedCsvReader:
        return ZippedCsvReader(schema.names, self.options["path"])


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Good and bad lines of all CSV files in the archives below ``folder``.

    Good lines have the columns of ``schema`` and ``source_file``. A line is bad if its number of
    fields is wrong or a value can't be read as its column's type; bad lines have ``source_file`` and
    ``line``, with the fields joined anew where they could be told apart.
    """
    spark.dataSource.register(ZippedCsv)
    text = T.StructType([T.StructField(n, T.StringType()) for n in [*schema.names, SOURCE_FILE, UNREADABLE]])
    lines = spark.read.format("zipped_csv").schema(text).load(folder)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    misread = reduce(lambda a, b: a | b, [F.col(n).isNotNull() & c.isNull() for n, c in typed.items()])
    bad = F.col(UNREADABLE).isNotNull() | misread
    good = lines.where(~bad).select(*[c.alias(n) for n, c in typed.items()], SOURCE_FILE)
    joined = F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n in schema.names])
    return good, lines.where(bad).select(SOURCE_FILE, F.coalesce(UNREADABLE, joined).alias("line"))
