"""File listings and small JSON records on any file system that Spark is configured for."""

import json
import re
from collections.abc import Iterator
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class HadoopFiles:
    """Hadoop FileSystem wrapper that supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._settings = sc._jsc.hadoopConfiguration()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isDirectory(hadoop_path)

    def data_names(self, folder: str) -> set[str]:
        """Return entry names, excluding marker and checksum files. Empty if `folder` is missing."""
        return set(self._visible_names(folder))

    def has_data(self, folder: str) -> bool:
        return any(self._visible_names(folder))

    def _visible_names(self, folder: str) -> Iterator[str]:
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for path comparisons."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        fs, hadoop_path = self._resolve(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> tuple[str, int, int]:
        """Return a (path, total size, modification time) fingerprint for change detection."""
        fs, hadoop_path = self._resolve(path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        return self.qualified(path), self.size(path), mtime

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def write_record(self, path: str, record: Any) -> None:
        """Write a small JSON record, overwriting any existing file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    def read_record(self, path: str) -> Any:
        """Read a JSON record, or return None if it is missing or partially written."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                return None
            raise
        finally:
            stream.close()
