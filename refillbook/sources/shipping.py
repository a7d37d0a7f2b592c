"""Distribute the library's modules to executors for the few steps that run Python in tasks."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from refillbook.sources.files import ManagedFolder, join_path, full_uri, publish_bytes
from refillbook.sources.scratch import get_checkpoint_folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to executors, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.write(path, path.relative_to(package_dir.parent))
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), package_dir.name)
    folder.remove_at_exit()
    location = join_path(folder.location, f"{folder.name}.zip")
    publish_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(full_uri(spark, location))
