"""Sinks for keyed messages, which the producer publishes to and consumers subscribe to."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playtally.session import configure
from playtally.sources.tables import MAX_BATCH_BYTES

MESSAGE_SCHEMA = "poll_id bigint, position int, published_at timestamp, key string, value string, topic string"
FILE_FORMATS = ("parquet", "json", "orc")

# The default JSON timestamp format truncates to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class MessageSink(Protocol):
    """A message broker or other transport for rows matching `MESSAGE_SCHEMA`."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer for the messages. The caller sets the checkpoint and trigger."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the published messages as a streaming DataFrame."""


class FileSink(NamedTuple):
    """A file-based sink, partitioned by topic, with exactly-once writes."""

    path: str
    file_format: str = "parquet"

    @classmethod
    def named(cls, location: str) -> "FileSink":
        """Create a sink from a path with an optional format prefix, e.g. 'json=/data/messages'."""
        file_format, _, path = location.partition("=")
        return (
            cls(path, file_format)
            if path and file_format in FILE_FORMATS
            else cls(location)
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        writer = messages.writeStream.format(self.file_format).partitionBy("topic")
        return writer.options(path=self.path, **_OPTIONS)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = configure(spark).readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.load(self.path, self.file_format, MESSAGE_SCHEMA, **_OPTIONS)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently committed messages as a batch DataFrame."""
        return configure(spark).read.load(
            self.path, self.file_format, MESSAGE_SCHEMA, **_OPTIONS
        )


Destination = str | MessageSink


def as_sink(destination: Destination) -> MessageSink:
    """Convert a location string to a `FileSink`, or return an existing sink unchanged."""
    return FileSink.named(destination) if isinstance(destination, str) else destination
