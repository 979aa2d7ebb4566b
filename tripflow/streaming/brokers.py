"""Message brokers for keyed topics, backed by Kafka or a shared directory."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, unix_millis

from tripflow import storage
from tripflow.functions.times import to_wall_clock
from tripflow.services import TIMESTAMP_TYPE, to_ddl
from tripflow.session import create_empty_dataframe
from tripflow.streaming.job import StreamJob
from tripflow.streaming.sources import stream_files

StartingOffsets = Literal["earliest", "latest"]

# Columns of a consumed message, in addition to its topic.
ENVELOPE_COLUMNS = {
    "partition_no": "int",
    "offset_no": "bigint",
    "sent_at": TIMESTAMP_TYPE,
    "msg_key": "binary",
    "msg_value": "binary",
}


class Broker(Protocol):
    """Broker interface. Publishing requires ``topic``, ``msg_key`` and ``msg_value`` columns."""

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""

    def subscribe(
        self, job: StreamJob, topic: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream a topic from ``start`` on the first run, and from the checkpoint on restart."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch DataFrame of messages."""

    def publish_stream(
        self,
        job: StreamJob,
        name: str,
        messages: DataFrame,
        output_mode: str = "append",
    ) -> None:
        """Publish a message stream. Use ``update`` mode to publish changes to an aggregate."""


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka-backed broker with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def read_options(
        self, topic: str, start: StartingOffsets = "earliest"
    ) -> dict[str, str]:
        return {**self.write_options(), "subscribe": topic, "startingOffsets": start}

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to the message envelope schema."""
        sent_at = to_wall_clock(col("timestamp"))
        envelopes = records.select(
            "topic", "partition", "offset", sent_at, "key", "value"
        )
        return envelopes.toDF("topic", *ENVELOPE_COLUMNS)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.select("topic", "msg_key", "msg_value").toDF(
            "topic", "key", "value"
        )

    def read(self, topic: str) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.read_options(topic))
        return self.from_records(reader.load())

    def subscribe(
        self, job: StreamJob, topic: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(topic, start)
        )
        return self.from_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        self.to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publish_stream(
        self,
        job: StreamJob,
        name: str,
        messages: DataFrame,
        output_mode: str = "append",
    ) -> None:
        writer = (
            self.to_records(messages)
            .writeStream.format("kafka")
            .outputMode(output_mode)
        )
        job.start(name, writer.options(**self.write_options()))


@dataclass(frozen=True)
class FolderBroker:
    """Parquet-backed broker for jobs that exchange messages through shared storage.

    Each write is staged and then renamed into place, so it is committed atomically and exactly
    once. A message's existing partition and offset are preserved; otherwise they are null.
    """

    spark: SparkSession
    folder: str

    def read(self, topic: str) -> DataFrame:
        if folders := storage.glob(self.spark, self._pattern(topic)):
            paths = (storage.escape_glob(folder.path) for folder in folders)
            messages = self.spark.read.schema(to_ddl(ENVELOPE_COLUMNS)).parquet(*paths)
        else:
            messages = create_empty_dataframe(self.spark, to_ddl(ENVELOPE_COLUMNS))
        return messages.select(lit(topic).alias("topic"), *ENVELOPE_COLUMNS)

    def subscribe(
        self, job: StreamJob, topic: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        def get_cutoff_ms() -> str:
            files = storage.glob(self.spark, f"{self._pattern(topic)}/*")
            return str(
                max((f.modified_ms for f in files if start == "latest"), default=-1)
            )

        modified_ms = unix_millis("_metadata.file_modification_time")
        messages = stream_files(
            self.spark, self._pattern(topic), "parquet", to_ddl(ENVELOPE_COLUMNS)
        )
        new_messages = messages.filter(
            modified_ms > int(job.remember(f"{topic}_start", get_cutoff_ms))
        )
        return new_messages.select(lit(topic).alias("topic"), *ENVELOPE_COLUMNS)

    def publish(self, messages: DataFrame) -> None:
        self._publish_once(messages, uuid.uuid4().hex)

    def publish_stream(
        self,
        job: StreamJob,
        name: str,
        messages: DataFrame,
        output_mode: str = "append",
    ) -> None:
        publisher_id = job.remember(f"{name}_publisher", lambda: uuid.uuid4().hex)

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._publish_once(batch_df, f"{publisher_id}-{batch_id:010d}")

        job.start(
            name,
            messages.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        )

    def _pattern(self, topic: str) -> str:
        return f"{storage.escape_glob(self.folder)}/published/*/topic={topic}"

    def _publish_once(self, messages: DataFrame, commit_id: str) -> None:
        published_dir = storage.create_directory(self.spark, f"{self.folder}/published")
        if storage.exists(self.spark, f"{published_dir}/{commit_id}"):
            # A replayed batch must still be executed so that its state updates are committed.
            messages.write.format("noop").mode("append").save()
            return
        defaults = {
            name: lit(None).cast(dtype) for name, dtype in ENVELOPE_COLUMNS.items()
        }
        defaults["sent_at"] = to_wall_clock(current_timestamp())
        columns = (
            c if c in messages.columns else defaults[c].alias(c)
            for c in ENVELOPE_COLUMNS
        )
        staging_dir = storage.unique_path(f"{self.folder}/pending", commit_id)
        messages.select("topic", *columns).write.partitionBy("topic").parquet(
            staging_dir
        )
        storage.move(self.spark, staging_dir, f"{published_dir}/{commit_id}")
