"""Batch and streaming I/O for post feeds and message logs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.payloads import decode_utf8
from postpulse.operators.feed import extract_posts
from postpulse.session import with_batch_size_limit
from postpulse.sources.folders import Folder

Options = Mapping[str, str]

FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text")
LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Channel:
    """Message transport between two jobs: a Spark format with its sink and source options."""

    format: str
    publishing: Options = field(default_factory=dict)
    subscribing: Options = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def defaulting_to(self, folder: Folder) -> "Channel":
        """Return the channel with a missing sink or source path defaulted to the other's path, or else ``folder``.

        Channels that are not file-based are returned unchanged.
        """
        if not self.is_files:
            return self
        path_option = {
            "path": self.publishing.get("path")
            or self.subscribing.get("path")
            or folder.path
        }
        return Channel(
            self.format,
            {**path_option, **self.publishing},
            {**path_option, **self.subscribing},
        )


def read_source(
    spark: SparkSession,
    source: str,
    options: Options,
    schema: str,
    streaming: bool = False,
) -> DataFrame:
    """Read any Spark source. File sources use the given schema and, when streaming, a micro-batch size limit."""
    reader = (spark.readStream if streaming else spark.read).format(source)
    if source not in FILE_FORMATS:
        return reader.options(**options).load()
    return (
        reader.schema(schema)
        .options(**(with_batch_size_limit(spark, options) if streaming else options))
        .load()
    )


def read_messages(
    spark: SparkSession,
    source: str,
    options: Options,
    streaming: bool = False,
    column: str = "value string",
) -> DataFrame:
    """Read one column of any Spark source, such as text files or Kafka, as the message ``payload``.

    ``column`` is a DDL definition (name and type), used as the schema for file sources. Invalid UTF-8 bytes are
    replaced so that they cannot fail the job.
    """
    records = read_source(spark, source, options, column, streaming)
    return records.select(decode_utf8(F.col(column.split()[0])).alias("payload"))


def normalize_payload_lines(df: DataFrame) -> DataFrame:
    """Normalize each ``payload`` to a single line that parses the same at any position in a file.

    Line feeds become carriage returns, which JSON treats the same way. A leading space, which JSON ignores, prevents
    the reader from interpreting an initial U+FEFF as the file's byte order mark.
    """
    return df.withColumn(
        "payload", F.concat(F.lit(" "), F.replace("payload", F.lit("\n"), F.lit("\r")))
    )


def read_lines(
    spark: SparkSession, path: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Read each line of the JSON Lines files under ``path`` as a ``payload``, including malformed lines."""
    return read_source(
        spark,
        "text",
        {"path": path, **LINE_OPTIONS, **options},
        "payload string",
        streaming,
    )


def read_posts(
    spark: SparkSession, path: str, streaming: bool = False, **options: str
) -> DataFrame:
    """Read posts from JSON Lines files, skipping notices, keep-alives and malformed lines."""
    return extract_posts(read_lines(spark, path, streaming, **options))


def create_message_writer(
    messages: DataFrame, sink: str, options: Options
) -> DataFrameWriter | DataStreamWriter:
    """Create a batch or streaming writer that appends each ``payload`` to a Spark sink as the ``value`` column."""
    values = messages.selectExpr("payload AS value")
    writer = values.writeStream if values.isStreaming else values.write.mode("append")
    return writer.format(sink).options(**options)


def write_messages(messages: DataFrame, sink: str, options: Options) -> None:
    """Append a batch DataFrame of messages to a message log."""
    create_message_writer(messages, sink, options).save()
