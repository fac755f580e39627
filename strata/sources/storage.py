"""Access to files by executors outside of Spark's own readers."""

from __future__ import annotations

from urllib.parse import unquote, urlparse


def filesystem_of(path: str):
    """A pyarrow filesystem and in-filesystem path for a Spark file URI."""
    import pyarrow.fs as pafs

    u = urlparse(path)
    if u.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(u.path)
    # Spark names S3 by its connector, pyarrow by its plain scheme.
    return pafs.FileSystem.from_uri("s3" + path[3:] if u.scheme in ("s3a", "s3n") else path)
