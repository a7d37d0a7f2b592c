"""Register the library's Parquet directories as tables in the Spark catalog.

The tables are external, so repointing or dropping one leaves its files untouched. They work with
both the built-in session catalog, which needs no server, and a shared metastore.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refillbook.functions.columns import is_in_strings, sql_text
from refillbook.session import session_options
from refillbook.sources import files

_OWNER = "refillbook.owner"
_VERSION = "refillbook.version"


class TableNameConflictError(ValueError):
    """Raised when the name is already used by a table that does not belong to this store."""


@dataclass(frozen=True)
class CatalogTable:
    """An external table with one directory under ``owner`` per ``partition_column`` value.

    If ``buckets`` is set, each partition is bucketed and sorted by ``key``, so Spark can join and
    group the table by that key without a shuffle.
    """

    spark: SparkSession
    name: str
    owner: str
    partition_column: str
    key: tuple[str, ...] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", self.name, re.ASCII):
            raise ValueError(
                f"a table is named 'table' or 'database.table', not {self.name!r}"
            )

    def version(self) -> int | None:
        """Return the table's version, or None if unregistered. Raise if it has another owner."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_OWNER) != self._uri():
            raise TableNameConflictError(
                f"{self.name} is not a table of the store at {self.owner}"
            )
        return int(properties[_VERSION])

    def read(self) -> DataFrame:
        """Read the table, including its partition column. Rows reflect the table at time of use."""
        return self.spark.table(self.name)

    def write_buckets(self, df: DataFrame, location: str, partition_by: str) -> None:
        """Write new directories in the table's layout. ``df`` must be partitioned by bucket."""
        temp_table = self._temporary_name()
        writer = df.write.partitionBy(partition_by)
        bucketed_scan_options = {
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
        }
        with session_options(self.spark, bucketed_scan_options):
            writer.bucketBy(self.buckets, *self.key).sortBy(*self.key).saveAsTable(
                temp_table, "parquet", path=files.full_uri(self.spark, location)
            )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def prepare(
        self, schema: StructType, partition_dirs: Mapping[str, str], version: int
    ) -> str:
        """Create a staging table over the directories and return its name for :meth:`switch_to`."""
        staging_table = self._temporary_name()
        key_sql = ", ".join(self.key)
        bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"""
            CREATE TABLE {staging_table} ({schema.toNullable().toDDL()}, {self.partition_column} string)
            USING parquet PARTITIONED BY ({self.partition_column}) {bucket_clause if self.buckets else ""}
            LOCATION {sql_text(self._uri("_catalog"))}
            TBLPROPERTIES ('{_OWNER}' = {sql_text(self._uri())}, '{_VERSION}' = '{version}')"""
        )
        partition_clauses = " ".join(
            f"PARTITION ({self.partition_column} = {sql_text(value)}) "
            f"LOCATION {sql_text(self._uri(directory))}"
            for value, directory in partition_dirs.items()
        )
        if partition_clauses:
            self.spark.sql(f"ALTER TABLE {staging_table} ADD {partition_clauses}")
        return staging_table

    def switch_to(self, staging_table: str) -> None:
        """Swap in a staging table, so that readers never see a partial set of partitions."""
        self.drop()
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        if self.version() is not None:
            self.spark.sql(f"DROP TABLE {self.name}")

    def in_partitions(self, values: Collection[str]) -> DataFrame:
        """Read the given partitions, excluding the partition column."""
        partition_filter = is_in_strings(self.partition_column, values)
        return self.read().filter(partition_filter).drop(self.partition_column)

    def _temporary_name(self) -> str:
        return f"{self.name}_{uuid4().hex}"

    def _uri(self, *path_parts: str) -> str:
        return files.full_uri(self.spark, files.join_path(self.owner, *path_parts))
