"""A streaming source for files that are overwritten in place.

Spark's file source processes each path only once and emits nothing for zero-byte files. Here an
offset is the folder listing, with each file's modification time and size, and a micro-batch holds
the files added or modified between two listings. As in Spark's built-in source, the driver lists
the folder and the tasks read the files.
"""

import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import DataStreamReader

from refillbook.sources import files
from refillbook.sources.shipping import ship_library

# The schema of Spark's ``binaryFile`` format.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Maps each relative file path to its modification time in nanoseconds and its size.
Listing = dict[str, list[int]]

_TASK_BYTES = 64 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


@dataclass
class _FilePartition(InputPartition):
    """The file versions read by a single task."""

    versions: Listing = field(default_factory=dict)
    cost: int = 0


def _file_signature(file_info: fs.FileInfo) -> list[int]:
    return [file_info.mtime_ns, file_info.size]


class ChangingFilesReader(DataSourceStreamReader):
    """Monitors the folder ``path`` for files whose name matches ``pathGlobFilter``.

    A file is ingested only after it has been unchanged for ``settleSeconds``, to avoid reading
    partially written files.
    """

    def __init__(self, options: Mapping[str, str]):
        self.uri = options["path"].rstrip("/")
        self.name_glob = options.get("pathGlobFilter", "*")
        self.settle_seconds = float(options.get("settleSeconds", "1"))

    def initialOffset(self) -> Listing:
        return {}

    def latestOffset(self) -> Listing:
        listing = self._list()
        latest_mtime_ns = max((mtime_ns for mtime_ns, _ in listing.values()), default=0)
        if abs(time.time() - latest_mtime_ns / 1e9) >= self.settle_seconds:
            return listing
        time.sleep(self.settle_seconds)
        return {
            name: signature
            for name, signature in self._list().items()
            if listing.get(name) == signature
        }

    def partitions(self, start: Listing, end: Listing) -> list[_FilePartition]:
        partitions = [_FilePartition()]
        for name, signature in end.items():
            if start.get(name) != signature:
                if partitions[-1].cost >= _TASK_BYTES:
                    partitions.append(_FilePartition())
                partitions[-1].versions[name] = signature
                partitions[-1].cost += _FILE_OPEN_COST_BYTES + signature[1]
        return partitions

    def read(
        self, partition: _FilePartition
    ) -> Iterator[tuple[str, datetime, int, bytes]]:
        """Read the listed file versions. Files overwritten since are left for a later batch."""
        file_system, folder = self._open()
        for name, signature in partition.versions.items():
            path = files.join_path(folder, name)
            try:
                with file_system.open_input_stream(path, compression=None) as stream:
                    content = stream.read()
            except FileNotFoundError:
                continue
            if _file_signature(file_system.get_file_info(path)) == signature:
                modified_at = datetime.fromtimestamp(signature[0] / 1e9, UTC)
                yield files.join_path(self.uri, name), modified_at, len(
                    content
                ), content

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(quote(self.uri, safe=":/@"))

    def _list(self) -> Listing:
        file_system, folder = self._open()
        listing = {}
        for info in file_system.get_file_info(fs.FileSelector(folder, recursive=True)):
            name = info.path.removeprefix(folder).lstrip("/")
            is_hidden = any(part.startswith((".", "_")) for part in name.split("/"))
            if (
                info.is_file
                and not is_hidden
                and fnmatchcase(info.base_name, self.name_glob)
            ):
                listing[name] = _file_signature(info)
        # Sort the keys because Spark compares offsets as serialized strings.
        return dict(sorted(listing.items()))


class ChangingFiles(DataSource):
    """The ``changing_files`` data source, for any file system that pyarrow supports."""

    @classmethod
    def name(cls) -> str:
        return "changing_files"

    def schema(self) -> str:
        return FILE_SCHEMA

    def streamReader(self, schema) -> ChangingFilesReader:
        return ChangingFilesReader(self.options)


def read_changing_files(
    spark: SparkSession, reader: DataStreamReader, folder: str
) -> DataFrame:
    """Stream one row per observed version of each file under the folder, including empty files."""
    ship_library(spark)
    spark.dataSource.register(ChangingFiles)
    return reader.load(files.full_uri(spark, folder), ChangingFiles.name())
