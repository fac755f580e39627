"""Tables published as versions, so that a reader never meets a half-written table.

A store is a folder of one or more tables. Every write goes to a new folder below
``data`` that nothing changes afterwards. One small file below ``versions`` then names the
partition folders that make up every table of the store. That file appears in a single
rename, once all its data is in place, and the newest such file is the current state. So
several tables change together or not at all, a job that stops midway changes nothing, and
earlier versions stay readable.

A store has one writer at a time. What a stopped job has written stays as unnamed folders.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from strata.sinks.parquet import write_table

# A row with ``types`` gives a table's columns; each other row is one of its partition folders.
ENTRY_TYPE = "name string, types string, folder string"
WRITE = "strata_write"


def _version_files(spark: SparkSession, root: str) -> list[str]:
    try:
        return spark.read.schema(ENTRY_TYPE).json(f"{root}/versions").inputFiles()
    except AnalysisException:  # nothing published yet
        return []


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the current version, from 1; 0 if nothing was published. Only lists files."""
    return max((int(re.search(r"/version=(\d+)/", f)[1]) for f in _version_files(spark, root)), default=0)


def _entries(spark: SparkSession, root: str, version: int) -> list[tuple]:
    if not version:
        return []
    rows = spark.read.schema(ENTRY_TYPE).json(f"{root}/versions/version={version}")
    return [tuple(r) for r in rows.select("name", "types", "folder").collect()]


def _read(spark: SparkSession, root: str, name: str, entries: list[tuple], as_text: Sequence[str] = ()) -> DataFrame:
    types = [t for n, t, _ in entries if n == name and t]
    if not types:
        raise ValueError(f"{root!r} has no published table {name!r}")
    fields = T.StructType.fromJson(json.loads(types[0])).fields
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in as_text else f for f in fields])
    folders = [f"{root}/{folder}" for n, _, folder in entries if n == name and folder]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/data/{name}").parquet(*folders).select(*schema.names)


def read_published(spark: SparkSession, root: str, name: str = "rows", version: int | None = None) -> DataFrame:
    """A table of the store as the current version has it, or as ``version`` had it."""
    at = latest_version(spark, root) if version is None else version
    return _read(spark, root, name, _entries(spark, root, at))


def is_published(spark: SparkSession, root: str) -> bool:
    return latest_version(spark, root) > 0


def _partition_of(folder: str) -> tuple:
    """Values in a partition folder's name, as text."""
    values = [unquote(part.split("=", 1)[1]) for part in folder.split("/") if "=" in part and not part.startswith(WRITE + "=")]
    return tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values)


class Draft:
    """The next version of a store; nothing of it is visible until it is published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version = latest_version(spark, root) + 1
        self._entries = _entries(spark, root, self.version - 1)
        self._changing = threading.Lock()

    def has(self, name: str) -> bool:
        return any(n == name for n, _, _ in self._entries)

    def read(self, name: str = "rows", *, as_text: Sequence[str] = ()) -> DataFrame:
        """The table as this draft has it so far. Partition columns in ``as_text`` hold the text
        of their folders' names, ``05`` rather than 5, so that they can be written back alike."""
        return _read(self.spark, self.root, name, self._entries, as_text)

    def write(
        self,
        df: DataFrame,
        name: str = "rows",
        *,
        partition_by: Sequence[str] = (),
        replaces: Sequence[tuple] | None = None,
        **options,
    ) -> int:
        """Write ``df`` as the table, or as its partitions ``replaces``; returns the rows written.

        ``replaces`` has the values of each partition in ``partition_by`` order. Such a partition
        is left out where ``df`` has no rows for it, and the others stay as they are. Rows
        outside ``replaces`` are refused. ``options`` are those of :func:`write_table`. Several
        threads may write different partitions at once.
        """
        folder = f"data/{name}/{WRITE}={uuid.uuid4().hex}"
        rows = write_table(df, f"{self.root}/{folder}", partition_by=partition_by, **options)
        found = []
        if rows:
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
            within = F.regexp_extract("path", f"{re.escape(folder)}(.*)/[^/]+$", 1)
            found = [folder + r[0] for r in files.load(f"{self.root}/{folder}").select(within).distinct().collect()]
        with self._changing:
            kept = []
            if replaces is not None:
                gone = {tuple(None if v is None else str(v) for v in values) for values in replaces}
                stray = sorted({str(p) for p in map(_partition_of, found) if p not in gone})
                if stray:
                    raise ValueError(f"rows outside the partitions to replace: {', '.join(stray[:5])}")
                kept = [e for e in self._entries if e[0] == name and (e[1] or _partition_of(e[2]) not in gone)]
            if not any(e[2] for e in kept):  # partition columns get the types they are read with
                schema = self.spark.read.parquet(f"{self.root}/{folder}").schema if rows else df.schema
                kept = [(name, schema.json(), None)]
            self._entries = [e for e in self._entries if e[0] != name] + kept + [(name, None, f) for f in sorted(found)]
        return rows

    def publish(self) -> int:
        """Make this the current version and return its number."""
        entries = self.spark.createDataFrame(self._entries, ENTRY_TYPE).coalesce(1)
        entries.write.mode("append").json(f"{self.root}/versions/version={self.version}")
        return self.version


@contextmanager
def next_version(spark: SparkSession, root: str) -> Iterator[Draft]:
    """A draft that is published when the block ends, and dropped when it fails."""
    draft = Draft(spark, root)
    yield draft
    draft.publish()
