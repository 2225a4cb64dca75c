"""Direct Hadoop file system access, for listing paths and for small metadata caches that avoid table scans."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MAX_CONCURRENT_LISTINGS = 16


def locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop Path and FileSystem. PySpark has no API to list files with the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the FileStatus of every file and directory matching a glob pattern."""
    path, file_system = locate(spark, pattern)
    return file_system.globStatus(path) or ()


def look_up_concurrently(
    lookup_fn: Callable[[Any], Any], keys: Iterable[Any]
) -> dict[Any, Any]:
    """Map each key to ``lookup_fn(key)``. Calls run concurrently because object store latency is high."""
    keys = list(keys)
    with ThreadPoolExecutor(MAX_CONCURRENT_LISTINGS) as pool:
        return dict(zip(keys, pool.map(lookup_fn, keys)))


@dataclass(frozen=True)
class JsonCache:
    """A JSON file of cached metadata that can be recomputed from the tables if it is lost."""

    spark: SparkSession
    path: str

    def read(self) -> Any:
        """Return the parsed JSON, or None if the file is missing, unreadable or truncated."""
        path, file_system = locate(self.spark, self.path)
        if not file_system.exists(path):
            return None
        try:
            with closing(file_system.open(path)) as stream:
                return json.loads(stream.readAllBytes())
        except (Py4JJavaError, ValueError):
            return None

    def write(self, content: Any) -> None:
        """Overwrite the file with ``content`` serialized as JSON."""
        path, file_system = locate(self.spark, self.path)
        with closing(file_system.create(path)) as stream:
            stream.write(json.dumps(content).encode())
