"""Lightweight metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFiles:
    """A wrapper around the Hadoop FileSystem API that resolves the file system for each path."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises FileExistsError if the path exists."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder within the same file system. The destination must not exist."""
        fs, dest_path = self._resolve(new_path)
        fs.mkdirs(dest_path.getParent())
        if fs.exists(dest_path) or not fs.rename(self._path_class(path), dest_path):
            raise OSError(f"Cannot rename {path} to {new_path}")

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class Journal:
    """An append-only log of small JSON records, numbered consecutively from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFiles(spark)
        self._folder = folder

    def has(self, seq: int) -> bool:
        return self._files.exists(self._path(seq))

    def latest(self) -> tuple[int, Any]:
        """Return the latest sequence number and record, or (0, None). Exponential search avoids listing the folder."""
        upper = 1
        while self.has(upper):
            upper *= 2
        latest_seq = (
            bisect_left(
                range(upper), True, lo=upper // 2 + 1, key=lambda seq: not self.has(seq)
            )
            - 1
        )
        return latest_seq, (
            json.loads(self._files.read_text(self._path(latest_seq)))
            if latest_seq
            else None
        )

    def append(self, seq: int, record: Any) -> None:
        """Append a record. Raises FileExistsError if another writer has already used the sequence number."""
        self._files.publish_text(self._path(seq), json.dumps(record, indent=1))

    def _path(self, seq: int) -> str:
        return f"{self._folder}/{seq:010d}.json"
