"""Topic sources and sinks with the message schema.

Offline, a topic is a Parquet folder per topic (`topic=<name>/`), holding the columns a Kafka record
carries. The same functions read Kafka when a broker is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as C
from . import schemas
from .tables import read_table

MESSAGE_COLUMNS = ("topic", "key", "value", "partition", "offset", "timestamp")


def only_event_topics(messages: DataFrame) -> DataFrame:
    """Rows of the six event topics (exact names); dead-letter and audit topics are left out."""
    return messages.filter(F.col("topic").isin(*C.EVENT_TOPICS))


def topic_source(spark: SparkSession, base: str) -> DataFrame:
    """The six event topics as a batch, every row kept (redeliveries and bad values included)."""
    return spread(only_event_topics(read_table(spark, base, "messages")).select(*MESSAGE_COLUMNS))


SMALL_INPUT = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over the cluster's cores before CPU-heavy parsing.

    An input of a few file splits, such as one Parquet row group, would keep most cores idle. It is at most `SMALL_INPUT`
    splits, so that little is ever moved; a larger input is read as its files are laid out.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, SMALL_INPUT) else df


def kafka_source(spark: SparkSession, bootstrap: str, topics=C.EVENT_TOPICS, stream: bool = True,
                 **options: str) -> DataFrame:
    """The event topics read from Kafka with the message columns (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap) \
        .option("subscribe", ",".join(topics))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


def stream_source(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Message files as a stream with the declared message schema: all new files in a micro-batch, or a few."""
    reader = spark.readStream.schema(schemas.MESSAGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_topics(messages: DataFrame, folder: str) -> None:
    """Write keyed messages, one folder per topic, replacing what a failed earlier attempt left.

    Each (topic, partition) is numbered from offset 0 in the order given by `order_by` upstream;
    the write is an overwrite of the whole output, so a retried write leaves exactly one copy.
    Range partitioning on the offset splits a hot topic partition over several tasks, each
    writing one contiguous offset run.
    """
    (messages.repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode("overwrite").partitionBy("topic").parquet(folder))


def read_topics(spark: SparkSession, folder: str, topics=None) -> DataFrame:
    """Read topic folders back with the message schema; `topics` prunes to those partitions."""
    df = spark.read.schema(schemas.MESSAGE).parquet(folder)
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df.select(*MESSAGE_COLUMNS)


def write_kafka(messages: DataFrame, bootstrap: str) -> None:
    """Publish to Kafka with the producer settings of the service: all acks, retries, lz4 batches."""
    (messages.select("topic", "key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap)
     .option("kafka.acks", "all").option("kafka.retries", "3")
     .option("kafka.linger.ms", "5").option("kafka.compression.type", "lz4")
     .save())
