"""The transaction and alert topics, as Kafka streams or landed tables.

A landed topic is a table with the Kafka record columns (key, value, topic,
partition, offset, timestamp, timestampType).  Batch jobs read it with
``read_landed_topic``; streaming jobs read a folder of landed files with
``read_landed_topic_stream``, or a live broker with ``read_kafka_stream``
(which needs the Spark Kafka connector on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen.schema import TOPIC_MESSAGE


def read_landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic table (Parquet) with the Kafka record columns.

    ``spark.sql.files.maxPartitionBytes`` sets how many messages a task decodes.
    """
    return spark.read.parquet(path)


def read_landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed topic files as a stream, one or more files per micro-batch."""
    reader = spark.readStream.schema(TOPIC_MESSAGE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; lost offsets do not stop the stream."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def publish_messages(messages: DataFrame, path: str | None = None, topic: str = "transactions",
                     fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` messages, with their ``headers`` if they have any, to a topic.

    With ``fmt="kafka"`` the messages go to ``topic`` on the broker named in
    ``options`` (``kafka.bootstrap.servers``); otherwise they are appended to
    ``path`` as a landed-topic stand-in.
    """
    writer = messages.select("key", "value", *[c for c in messages.columns if c == "headers"]).write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", topic).save()
    else:
        writer.format(fmt).mode("append").save(path)
