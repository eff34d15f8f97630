"""Utilities for folders and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MAX_FOLDER_NAME_LENGTH = 160


def sanitize_folder_name(name: str) -> str:
    """Convert any string to a safe, unique folder name. Already safe names are unchanged."""
    escaped = quote(name, safe="")
    # Spark skips folders that start with a dot or an underscore.
    if not escaped[:1].isalnum() or len(escaped) > MAX_FOLDER_NAME_LENGTH:
        digest = hashlib.sha256(name.encode()).hexdigest()[:16]
        return f"{digest}+{escaped[:MAX_FOLDER_NAME_LENGTH]}"
    return escaped


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def arrow_location(qualified: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path for use in tasks."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", qualified), safe="/:@"))


class HadoopFileSystem:
    """File operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Fully qualify a path so the catalog does not resolve it against its warehouse folder."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_json(self, path: str) -> dict:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        self.write_text(path, json.dumps(content, indent=2, default=str) + "\n")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Never overwrites an existing file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy a file or folder on the driver, without starting a Spark job."""
        delete_source = overwrite = False
        self._hadoop.FileUtil.copy(
            *self._locate(source),
            *self._locate(target),
            delete_source,
            overwrite,
            self._configuration,
        )

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = self.qualified(f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder from ``new_temporary_folder`` before exit. Other paths are ignored."""
        fs, hadoop_path = self._locate(path)
        if fs.cancelDeleteOnExit(hadoop_path):
            recursive = True
            fs.delete(hadoop_path, recursive)
