"""Caching for real reuse, released even when the block fails."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the block and unpersist that same frame afterwards.

    Only use it when a frame is scanned more than once; a single pass is
    cheaper straight from storage. Blocks spill to disk rather than fail.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
