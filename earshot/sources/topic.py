"""The play topic: reading messages and writing keyed message folders.

Offline the topic is a folder of Parquet files with columns
``seq, topic_partition, msg_offset, arrival_time, key, value``; ``seq``
orders messages within a partition. With a Kafka cluster the same readers and
writers take ``format="kafka"`` and Kafka options instead (the Kafka
connector package must be on the classpath).

:func:`write_keyed_messages` is the keyed sink: every message with the same
non-null key lands in the same output partition, in ascending ``seq`` within
it, like a keyed producer writing to a partitioned topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "seq BIGINT, topic_partition INT, msg_offset BIGINT, arrival_time TIMESTAMP, "
    "key BINARY, value BINARY"
)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The topic as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic folder as a stream from its earliest message.

    ``file_glob`` selects the topic's files when the folder holds other
    tables too. Each file is read once; progress is kept in the checkpoint of
    the query that consumes the stream, so a restart resumes after the last
    processed file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic from Kafka, with the offline columns (``seq`` from partition and offset)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(10**12) + F.col("offset")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_time"),
        "key",
        "value",
    )


def keyed_partition(key_col: str, order_cols: list[str], n: int):
    """Output partition for a keyed message: a hash of the key, or of its position for null keys."""
    position = F.xxhash64(*[F.col(c) for c in order_cols])
    return F.pmod(F.coalesce(F.xxhash64(F.col(key_col)), position), F.lit(n)).cast("int")


def write_keyed_messages(
    messages: DataFrame, path: str, n: int | None = None, order_cols: list[str] | None = None
) -> None:
    """Write messages to ``path`` in ``n`` keyed partitions, ordered by ``order_cols`` within each.

    Without ``n``, there is a partition for each core of the cluster.
    Partition ``p`` is the folder ``out_partition=p``. Messages of one key
    share a partition; null keys are spread by position, since they carry no
    affinity. Tasks write ranges of a partition's order (``order_cols``, default
    ``seq``), so a popular key is shared out, and its files follow one another
    by name.
    """
    order = order_cols or ["seq"]
    n = n or messages.sparkSession.sparkContext.defaultParallelism
    (
        messages.withColumn("out_partition", keyed_partition("key", order, n))
        .repartitionByRange("out_partition", *order)
        .sortWithinPartitions("out_partition", *order)
        .write.mode("errorifexists")
        .partitionBy("out_partition")
        .parquet(path)
    )


def read_keyed_messages(spark: SparkSession, path: str) -> DataFrame:
    """A keyed message folder written by :func:`write_keyed_messages`."""
    return spark.read.parquet(path)


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` to Kafka, retrying each send five times 500 ms apart."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.retries", "5")
        .option("kafka.retry.backoff.ms", "500")
        .option("topic", topic)
        .save()
    )
