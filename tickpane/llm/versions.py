"""Versioned storage for small, immutable JSON documents."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from tickpane.sources.files import FileSystem


class VersionStore:
    """Stores versions as ``<name>-<version>.json`` files in a directory. Writing an existing version fails."""

    def __init__(self, spark: SparkSession, directory: str, name: str) -> None:
        self._files = FileSystem(spark, directory)
        self._name = name

    def read(self, version: int | None = None) -> dict | None:
        """Read the given version. By default, return the latest version, or None if the store is empty."""
        filename = (
            self._files.last_match(f"{self._name}-*.json")
            if version is None
            else self._file(version)
        )
        return json.loads(self._files.read_text(filename)) if filename else None

    def publish(self, version: int, content: dict) -> None:
        """Write ``content`` as a new version."""
        self._files.publish_text(self._file(version), json.dumps(content))

    def _file(self, version: int) -> str:
        return f"{self._name}-{version:08d}.json"
