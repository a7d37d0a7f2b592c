"""Base classes for streaming jobs: inbox reading, checkpointing and idempotent batch processing."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from refillbook.session import session_options
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path, short_lived_scratch
from refillbook.sources.tables import SCHEMAS

# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Streams Parquet files with the ``input_table`` schema, storing all state under ``state``."""

    input_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state

    def read(self, reader: DataStreamReader, inbox: str) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        return reader.schema(SCHEMAS[self.input_table]).parquet(inbox)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent: Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""

    def figures(self) -> dict[str, Any]:
        """Return the metrics collected by :meth:`catch_up`."""
        return {}

    def start(
        self, inbox: str, batch_bytes: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start streaming from the inbox with a trigger such as ``processingTime="10 minutes"``.

        ``batch_bytes`` is a soft limit on batch size; remaining files are left for later batches.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.apply(batch_df, batch_id)

        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return (
            self.prepare(self.read(reader, inbox))
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", join_path(self.state, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inbox: str, batch_bytes: int | None = None) -> None:
        """Process all new files in the inbox, then stop."""
        self.start(inbox, batch_bytes, availableNow=True).awaitTermination()

    def finish(self, inbox: str) -> None:
        """Process the remaining files when no more input will arrive."""
        self.catch_up(inbox)

    def as_table(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch as Parquet in the job's session, for repeated reads and pruning."""
        path = new_scratch_path(self.spark)
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)


class StatefulStream(StreamJob, ABC):
    """Base class for jobs that keep part of their state in Spark's state store.

    Spark fixes the number of state partitions on the first run, and commits each in every batch.
    Set it with ``state_partitions``, or pass 0 to use the session's shuffle partition count. State
    is only committed for a batch that has been fully consumed.
    """

    state_options: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, state: str, state_partitions: int = 0):
        super().__init__(spark, state)
        self.state_partitions = state_partitions

    def start(self, inbox, batch_bytes=None, **trigger):
        partition_options = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        options = self.state_options | (
            partition_options if self.state_partitions else {}
        )
        with session_options(self.spark, options):
            return super().start(inbox, batch_bytes, **trigger)
