"""Versioned outputs with atomic overwrites and appends.

Each write goes to a new folder and is committed by writing a marker file last. A failed run
therefore leaves the previous output intact, and readers never see a mix of two runs. This also
avoids renames and deletes, which are slow and non-atomic on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from churnlight.errors import MissingOutputError
from churnlight.sources.files import HadoopFileSystem, base_name

PUBLISHED_MARKER = "_PUBLISHED"


class VersionedFolder:
    """A folder of numbered versions, named ``v<number>-<attempt>``."""

    def __init__(self, spark: SparkSession, root: str, content: str = "output"):
        self._files = HadoopFileSystem(spark)
        self.spark = spark
        self.root = self._files.qualified(root)
        self.content = content

    def versions(self) -> dict[int, str]:
        """Map each published version number to its folder, oldest first."""
        markers = self._files.glob(f"{self.root}/v[0-9]*-*/{PUBLISHED_MARKER}")
        folders = [marker.removesuffix(f"/{PUBLISHED_MARKER}") for marker in markers]
        return {
            int(base_name(folder)[1:].partition("-")[0]): folder for folder in folders
        }

    def has(self, version: int) -> bool:
        return bool(self._files.glob(f"{self._prefix(version)}*/{PUBLISHED_MARKER}"))

    def current(self) -> str:
        """Return the folder of the latest published version."""
        versions = self.versions()
        if not versions:
            raise MissingOutputError(
                f"No {self.content} is stored under {self.root}; run the stage that writes it first"
            )
        return versions[max(versions)]

    def superseded(self) -> list[str]:
        """List the folders older than the current version, including unpublished ones."""
        current_prefix = base_name(self.current()).partition("-")[0]
        folders = self._files.glob(f"{self.root}/v[0-9]*-*")
        return [folder for folder in folders if base_name(folder) < current_prefix]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the block succeeds."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        folder = self._prefix(version) + uuid.uuid4().hex[:8]
        yield folder
        self._files.write_text(f"{folder}/{PUBLISHED_MARKER}", "")

    def _prefix(self, version: int) -> str:
        return f"{self.root}/v{version:09d}-"
