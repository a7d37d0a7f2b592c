"""Hadoop file system operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(location: str, *parts: str) -> str:
    """Append path components to a base location."""
    return "/".join([location.rstrip("/"), *parts])


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first file name under a location or glob, skipping hidden and marker files."""
    file_system, path = _resolve(spark, pattern)
    for match in file_system.globStatus(path) or []:
        entries = file_system.listFiles(match.getPath(), True)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the location's fully qualified URI, including scheme and authority."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically write a small UTF-8 file. See :func:`publish_bytes`."""
    publish_bytes(spark, location, text.encode())


def publish_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically write a small new file. An existing file is never overwritten."""
    folder, _, name = location.rpartition("/")
    temp_path = join_path(folder, f".{name}.{uuid4().hex}")
    file_system, path = _resolve(spark, temp_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, path = _resolve(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve(spark, source)[1], path):
        raise OSError(f"could not rename {source} to {target}")


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.location = join_path(parent, self.name)
        self._file_system, self._path = _resolve(spark, self.location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
