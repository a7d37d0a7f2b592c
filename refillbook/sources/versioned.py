"""A versioned Parquet table with atomic commits.

Spark can't overwrite a folder that it is reading, and readers must not see partial writes. Every
change therefore writes new folders and then commits a small numbered manifest that lists the
active folders. Earlier versions stay readable. A table supports one writer at a time.
"""

import json
import re
from collections.abc import Collection, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refillbook.sources import files
from refillbook.sources.tables import empty_table

PARTITION_FOLDER = "part"


class MissingTableError(FileNotFoundError):
    """The table was never created, or has been dropped."""


class Draft(NamedTuple):
    """Written but uncommitted data: its folder relative to the table, and its schema."""

    folder: str
    schema: dict[str, Any]

    def step(self, column: str, value: int) -> "Draft":
        """Return the part of the draft with the given value of a step partition column."""
        return self._replace(folder=f"{self.folder}/{column}={value}")


class VersionedTable:
    """A table at a location, pinned to the last version that this instance opened or wrote.

    ``partition`` computes each row's partition name. A change rewrites only the partitions that it
    specifies. With ``regroup``, rows are rebalanced by partition before writing, which keeps the
    file count low while spreading a skewed partition over many tasks. Each file is sorted by
    ``order`` to enable data skipping on those columns. A write fails if another writer has
    committed a version in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column,
        regroup: bool = True,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.partition = partition
        self.regroup = regroup
        self.order = order
        self._own_folders: list[files.ManagedFolder] = []
        manifests = files.list_names(spark, files.join_path(location, "_versions"))
        versions = [
            int(name.removesuffix(".json")) for name in manifests if name[0].isdigit()
        ]
        self.version = max(versions, default=0)
        self._state: dict[str, Any] = {}
        if self.version:
            self._state = json.loads(files.read_text(spark, self._file(self.version)))

    @property
    def exists(self) -> bool:
        """Whether the table has been created and not dropped."""
        return bool(self._state)

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata that writers committed with their data, such as the last batch applied."""
        return self._state.get("notes", {})

    @property
    def partitions(self) -> dict[str, list[str]]:
        """The active folders of each partition, relative to the table's location."""
        return self._state.get("partitions", {})

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        self.require()
        return StructType.fromJson(self._state["schema"])

    def require(self) -> None:
        """Raise ``MissingTableError`` unless the table exists."""
        if not self.exists:
            raise MissingTableError(
                f"no table at {self.location}: dropped or never created"
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        folders = [
            folder
            for name, folders in self.partitions.items()
            if partitions is None or name in partitions
            for folder in folders
        ]
        return self._read_folders(folders, self.schema)

    def join(
        self, keys_df: DataFrame, how: str, partitions: Collection[str]
    ) -> DataFrame:
        """Join partitions to distinct keys on ``order``. Use the result before the next commit."""
        return self.read(partitions).join(keys_df, list(self.order), how)

    def write(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        into: str | None = None,
        **notes: Any,
    ) -> None:
        """Commit a version that adds ``df``, overwriting the partitions in ``replacing``.

        Rows are written to their computed partitions, or all to ``into`` if it is given.
        """
        self.publish(self.draft(df, into=into), replacing, **notes)

    def replace(
        self, delete_keys_df: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Atomically delete rows by ``order`` key and insert ``df`` within the given partitions."""
        retained_df = self.join(delete_keys_df, "left_anti", partitions)
        self.publish(
            self.draft(retained_df.unionByName(df, allowMissingColumns=True)),
            partitions,
        )

    def draft(self, df: DataFrame, *steps: str, into: str | None = None) -> Draft:
        """Write data without committing it. ``steps`` columns partition it for separate commits."""
        target = self._new_folder()
        partition = self.partition if into is None else F.lit(into)
        output_df = df.withColumn(PARTITION_FOLDER, partition)
        self._save(output_df, target.location, [*steps, PARTITION_FOLDER])
        return Draft(target.name, df.drop(*steps).schema.jsonValue())

    def publish(
        self, draft: Draft, replacing: Collection[str] = (), **notes: Any
    ) -> None:
        """Commit a draft as a new version, with the same semantics as :meth:`write`."""
        partitions = {
            name: paths
            for name, paths in self.partitions.items()
            if name not in replacing
        }
        for name, folder in self._partition_folders(draft.folder).items():
            partitions[name] = [*partitions.get(name, []), folder]
        notes = self.notes | notes
        self._publish(
            {"schema": draft.schema, "partitions": partitions, "notes": notes}
        )

    def exchange(
        self, draft: Draft, removed_folders: Collection[str], **notes: Any
    ) -> None:
        """Commit a version that adds all steps of a draft and excludes ``removed_folders``."""
        removed_prefixes = tuple(f"{folder}/" for folder in removed_folders)
        partitions = {
            name: retained
            for name, folders in self.partitions.items()
            if (
                retained := [
                    folder
                    for folder in folders
                    if not f"{folder}/".startswith(removed_prefixes)
                ]
            )
        }
        for step in files.list_names(
            self.spark, files.join_path(self.location, draft.folder)
        ):
            for name, folder in self._partition_folders(
                f"{draft.folder}/{step}"
            ).items():
                partitions.setdefault(name, []).append(folder)
        notes = self.notes | notes
        self._publish(
            {"schema": draft.schema, "partitions": partitions, "notes": notes}
        )

    def truncate(self, **notes: Any) -> None:
        """Commit a version with the same schema and no rows."""
        self.require()
        self._publish(self._state | {"partitions": {}, "notes": self.notes | notes})

    def drop(self) -> None:
        """Mark the table as dropped and delete the data that this instance wrote.

        Folders from earlier runs are left to the storage retention policy.
        """
        if self.exists:
            self._publish({})
        while self._own_folders:
            self._own_folders.pop().remove()

    def data_folders(self) -> list[str]:
        """List all data folders in storage, including those that no version references."""
        names = files.list_names(self.spark, self.location)
        return [
            files.join_path(self.location, name)
            for name in names
            if re.match("v[0-9]+-", name)
        ]

    def _new_folder(self) -> files.ManagedFolder:
        folder = files.ManagedFolder(
            self.spark, self.location, f"v{self.version + 1:06d}"
        )
        self._own_folders.append(folder)
        return folder

    def _save(
        self, df: DataFrame, location: str, partition_cols: Sequence[str]
    ) -> None:
        if self.regroup:
            df = df.hint("rebalance", *partition_cols)
        sorted_df = (
            df.sortWithinPartitions(*partition_cols, *self.order) if self.order else df
        )
        sorted_df.write.parquet(location, partitionBy=partition_cols)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, files.join_path(self.location, folder))
        prefix = f"{PARTITION_FOLDER}="
        return {
            n.removeprefix(prefix): f"{folder}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _read_folders(
        self, folders: Iterable[str], schema: StructType | str
    ) -> DataFrame:
        locations = [files.join_path(self.location, folder) for folder in folders]
        if not locations:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def _file(self, version: int) -> str:
        return files.join_path(self.location, "_versions", f"{version:06d}.json")

    def _publish(self, manifest: dict[str, Any]) -> None:
        files.publish_text(
            self.spark, self._file(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self._state = manifest
