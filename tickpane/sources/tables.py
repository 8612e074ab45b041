"""Plain Parquet result tables with crash-safe overwrites and upserts."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickpane.functions.times import bucket_number
from tickpane.sources.files import FileSystem
from tickpane.sources.parquet import write_parquet
from tickpane.sources.scratch import cached
from tickpane.sources.segments import BatchId
from tickpane.windows import HOUR

# Takes the existing rows and the updates, and returns the merged rows that replace them.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_HOUR_PARTITION_COLUMN = "epoch_hour"
# An unpartitioned table stores its files in one default partition, so that a single rename replaces them all.
_DEFAULT_PARTITION_COLUMN = "chunk"


class Table:
    """A single-writer table at ``path``, readable with ``spark.read.parquet``.

    It is partitioned by the ``partition_by`` columns and then by the UTC hour of ``time``.

    An in-place overwrite would lose data if the job failed midway, and cannot read the data it replaces.
    New partitions are therefore staged in a hidden directory and moved into place according to a manifest,
    which lets the next run finish an interrupted commit. Replaced partitions are deleted only if this instance
    wrote them. All others are moved to the hidden ``_replaced`` directory, for the table's owner to restore or expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        time: Column | str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if time is not None:
            self._derived = {_HOUR_PARTITION_COLUMN: bucket_number(time, HOUR)}
        else:
            self._derived = (
                {} if partition_by else {_DEFAULT_PARTITION_COLUMN: F.lit(0)}
            )
        self._levels = [*partition_by, *self._derived]
        self._written: set[str] = set()
        self._files = FileSystem(spark, path)
        self._files.ensure_folder()

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._scan([""])

    def applied(self) -> dict[str, int]:
        """Finish any interrupted commit, and return the last committed batch number for each writer."""
        for manifest in self._files.matches("_draft-*/_{leaving,entering}.json"):
            self._complete(posixpath.dirname(manifest))
        markers = (
            name.removeprefix("_batch_").rpartition("_")
            for name in self._files.matches("_batch_*")
        )
        return {writer_id: int(batch_number) for writer_id, _, batch_number in markers}

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with ``df`` and clear all earlier batch markers. A replayed batch is skipped."""
        if self._is_new(batch_id):
            self._swap_in(
                df, "*=*", self._files.matches("{*=*,part-*,_batch_*}"), batch_id
            )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. A failure may leave a partial write, so readers must tolerate duplicates."""
        self.applied()
        write_parquet(self._placed(df), self._path, self._levels, append=True)

    def upsert(
        self, updates: DataFrame, merge: MergeFunction, batch_id: BatchId | None = None
    ) -> None:
        """Merge ``updates``, which must have one row per key, into the table. A replayed batch is skipped.

        Only affected partitions are read and rewritten, so a key must determine its partition.
        """
        if not self._is_new(batch_id):
            return
        leaf_glob = "/".join(["*=*"] * len(self._levels))
        last_entry = self._files.last_match("{*=*,part-*}")
        if last_entry is None:
            self._swap_in(updates, leaf_glob, [], batch_id)
            return
        if not last_entry.startswith(f"{self._levels[0]}="):
            raise ValueError(f"{self._path} holds a table with another layout")
        with cached(updates):
            affected_dirs = self._folders_of(updates)
            existing_dirs = list(filter(self._files.exists, affected_dirs))
            if affected_dirs:
                self._swap_in(
                    (
                        merge(self._scan(existing_dirs), updates)
                        if existing_dirs
                        else updates
                    ),
                    leaf_glob,
                    existing_dirs,
                    batch_id,
                )

    def _is_new(self, batch_id: BatchId | None) -> bool:
        last_committed = self.applied()
        return batch_id is None or batch_id.number > last_committed.get(
            batch_id.writer, -1
        )

    def _scan(self, partition_dirs: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(
            *[f"{self._path}/{name}" for name in partition_dirs]
        ).select(self._schema.names)

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions = (
            df.withColumns(self._derived).select(self._levels).distinct().collect()
        )
        return [
            "/".join(map(_partition_dir_name, self._levels, partition))
            for partition in partitions
        ]

    def _placed(self, df: DataFrame) -> DataFrame:
        output_df = df.select(self._schema.names).withColumns(self._derived)
        # Rebalance to avoid every task writing a small file to every hourly partition.
        return (
            output_df.hint("rebalance", *self._levels)
            if _HOUR_PARTITION_COLUMN in self._derived
            else output_df
        )

    def _swap_in(
        self,
        df: DataFrame,
        partition_glob: str,
        old_paths: list[str],
        batch_id: BatchId | None,
    ) -> None:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if _DEFAULT_PARTITION_COLUMN in self._derived:
            write_parquet(
                df.select(self._schema.names),
                f"{self._path}/{staging_dir}/{_partition_dir_name(_DEFAULT_PARTITION_COLUMN, 0)}",
            )
        else:
            write_parquet(self._placed(df), f"{self._path}/{staging_dir}", self._levels)
        new_paths = [
            name.removeprefix(f"{staging_dir}/")
            for name in self._files.matches(f"{staging_dir}/{partition_glob}")
        ]
        if batch_id:
            old_paths = old_paths + self._files.matches(f"_batch_{batch_id.writer}_*")
            new_paths.append(f"_batch_{batch_id.writer}_{batch_id.number}")
            self._files.publish_text(f"{staging_dir}/{new_paths[-1]}", "")

        # Publishing the manifest is the commit point.
        self._files.publish_text(
            f"{staging_dir}/_leaving.json",
            json.dumps({"outdated": old_paths, "fresh": new_paths}),
        )
        for name in self._written.intersection(old_paths):
            self._files.discard(name)
        self._complete(staging_dir)
        self._files.discard(staging_dir)
        self._written = self._written.difference(old_paths).union(new_paths)

    def _complete(self, staging_dir: str) -> None:
        """Apply a manifest's pending moves. Old and new paths share names, so its filename tracks the commit phase."""
        fs = self._files
        archive_manifest = f"{staging_dir}/_leaving.json"
        promote_manifest = f"{staging_dir}/_entering.json"
        if fs.exists(archive_manifest):
            for name in filter(
                fs.exists, json.loads(fs.read_text(archive_manifest))["outdated"]
            ):
                fs.move(name, f"_replaced/{staging_dir.removeprefix('_draft-')}/{name}")
            fs.move(archive_manifest, promote_manifest)
        for name in json.loads(fs.read_text(promote_manifest))["fresh"]:
            if fs.exists(f"{staging_dir}/{name}"):
                fs.move(f"{staging_dir}/{name}", name)
        fs.move(promote_manifest, f"{staging_dir}/_done.json")


def _partition_dir_name(column: str, value: str | int | None) -> str:
    """Return the Hive-style partition directory name. Only values that need no escaping are supported."""
    value_str = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    if not re.fullmatch(r"[\w.-]+", value_str, re.ASCII):
        raise ValueError(f"cannot upsert rows whose {column} is {value!r}")
    return f"{column}={value_str}"
