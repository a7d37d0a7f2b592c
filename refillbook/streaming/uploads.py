"""Streaming ingestion of whole claim files, either as raw files or as rows of a table."""

from abc import ABC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.ordering import with_global_row_number
from refillbook.sources.changing_files import FILE_SCHEMA, read_changing_files
from refillbook.streaming.job import StreamJob

INBOX_FORMATS = NEW_FILES, REWRITTEN_FILES, UPLOAD_TABLE = (
    "files",
    "rewritten",
    "table",
)

_FILES_PER_BATCH = 10**9


class UploadStream(StreamJob, ABC):
    """Base class for streams that ingest claim files from an inbox in one of ``INBOX_FORMATS``.

    - ``files``: a directory tree in which each path is ingested once. Files should be moved into
      place atomically, and empty files are skipped.
    - ``rewritten``: a directory tree in which a file is re-ingested whenever it changes, even if
      it is empty. Each batch includes all changes, regardless of ``batch_bytes``.
    - ``table``: Parquet files of uploads.

    Files are ordered by batch, modification time and path.
    """

    input_table = "claim_uploads"

    def __init__(self, spark: SparkSession, state: str, inbox_format: str):
        if inbox_format not in INBOX_FORMATS:
            raise ValueError(
                f"an inbox's format is one of {INBOX_FORMATS}, not {inbox_format!r}"
            )
        super().__init__(spark, state)
        self.inbox_format = inbox_format

    def read(self, reader, inbox):
        if self.inbox_format == UPLOAD_TABLE:
            return super().read(reader.option("pathGlobFilter", "*.parquet"), inbox)
        if self.inbox_format == REWRITTEN_FILES:
            return read_changing_files(self.spark, reader, inbox)
        return reader.load(inbox, "binaryFile", FILE_SCHEMA)

    def catch_up(self, inbox, batch_bytes=None):
        if self.inbox_format != REWRITTEN_FILES:
            super().catch_up(inbox, batch_bytes)
            return
        # With a Python source, availableNow stops after one batch, which may just be a retry.
        query = self.start(inbox, processingTime="200 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def as_uploads(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Convert a micro-batch to the uploads table schema."""
        df = self.as_table(batch)
        if self.inbox_format == UPLOAD_TABLE:
            return df
        sort_keys = ["modificationTime", "path"]
        return df.join(
            with_global_row_number(df.select(*sort_keys), sort_keys, "place"), sort_keys
        ).select(
            (F.col("place") + batch_id * _FILES_PER_BATCH).alias("upload_id"),
            F.col("path").alias("file_path"),
            F.col("content").alias("file_bytes"),
        )
