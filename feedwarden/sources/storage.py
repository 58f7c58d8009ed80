"""File operations that use the Hadoop FileSystem API to work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, for readers that expand patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(uri: str) -> str:
    """Decode a percent-encoded ``_metadata.file_path``."""
    return unquote(uri)


class Storage:
    """Access to the Hadoop file systems of a Spark session.

    An instance can only delete folders that it reserved with `claim` or `claim_below`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._claimed: set[str] = set()

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def find(self, folder: str, pattern: str) -> Iterator[str]:
        """Return the paths under `folder` that match the glob pattern, sorted by name."""
        fs, hadoop_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def size_bytes(self, folder: str) -> int:
        """Return the total size of the files under the folder."""
        fs, hadoop_path = self._resolve(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def claim(self, folder: str) -> str:
        """Reserve a folder path for this instance, failing if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._claimed.add(folder)
        return folder

    def claim_below(self, parent: str, prefix: str) -> str:
        """Reserve a uniquely named folder under `parent`."""
        return self.claim(f"{parent}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def discarded_on_error(self, folder: str) -> Iterator[str]:
        """Yield a reserved folder and delete it if the ``with`` block raises."""
        try:
            yield folder
        except Exception:
            self.discard(folder)
            raise

    def discard(self, folder: str) -> None:
        """Recursively delete a folder that this instance reserved."""
        if folder not in self._claimed:
            raise ValueError(f"{folder} was not made by this run")
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)
        self._claimed.remove(folder)
