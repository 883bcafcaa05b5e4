"""List directories through the session's Hadoop FileSystem API, so that any storage scheme works."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import compress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class Folder:
    """A directory on storage accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._storage = self._locate().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._storage.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.holds(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._locate())
        )

    def names_holding(self, name: str) -> set[str]:
        """Return the names of the subdirectories that contain ``name``, using a single glob call."""
        return {
            status.getPath().getParent().getName()
            for status in self._storage.globStatus(self._locate(f"*/{name}"))
        }

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._storage.makeQualified(self._locate()).depth()

    def _locate(self, name: str = ""):
        return self._hadoop_path(self.child(name))


class Storage(Folder):
    """Files and directories matching a path or glob, traversed without a full recursive listing. Paths are absolute.

    Locally mounted file systems are accessed directly, which avoids several JVM calls per file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        matches = self._storage.globStatus(self._locate()) or []
        self.folders = [
            status.getPath().toUri().getPath()
            for status in matches
            if status.isDirectory()
        ]
        self.files = {
            status.getPath().toUri().getPath()
            for status in matches
            if not status.isDirectory()
        }
        uri = self._storage.makeQualified(self._locate()).toUri()
        self.origin = f"{uri.getScheme()}://{uri.getAuthority() or ''}"
        self._mounted = uri.getScheme() == "file"

    def entries(self, directory: str) -> Iterator[str]:
        """Yield the paths of a directory's immediate children, in the order the file system returns them."""
        if self._mounted:
            with os.scandir(directory) as listing:
                yield from (entry.path for entry in listing)
        else:
            listing = self._storage.listStatusIterator(self._hadoop_path(directory))
            while listing.hasNext():
                yield listing.next().getPath().toUri().getPath()

    def files_among(self, paths: Sequence[str]) -> list[str]:
        """Return the paths that point to existing files."""
        if self._mounted:
            return list(filter(os.path.isfile, paths))
        with ThreadPoolExecutor() as pool:
            return list(
                compress(
                    paths,
                    pool.map(
                        lambda path: self._storage.isFile(self._hadoop_path(path)),
                        paths,
                    ),
                )
            )


def read_first_bytes(spark: SparkSession, uri: str, max_bytes: int = 2**16) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing it if necessary."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    with closing(path.getFileSystem(hadoop_conf).open(path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(max_bytes)
        )


@contextmanager
def missing_path_as_error(path: str) -> Iterator[None]:
    """Convert a Spark ``PATH_NOT_FOUND`` error raised within the block to ``FileNotFoundError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no CSV input at {path}") from error
        raise
