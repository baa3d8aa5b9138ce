"""Topic streams.

``topic_stream`` subscribes to topics of a message broker through Spark's
Kafka connector, or - where no broker is reachable - reads a folder of
Parquet files that hold rows in the connector's own shape. Either way the
result has the connector's seven columns and can be decoded with
``recordflow.operators.records.decode_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
"""Columns of a record as the Kafka connector delivers it."""

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription.

    ``starting_offsets`` applies to the first start on a new checkpoint only
    (``"latest"`` by default, ``"earliest"`` to read the backlog); afterwards
    the checkpoint decides. Deserialisers and offset commits are managed by
    the connector and are not set here.
    """
    if not topics:
        raise ValueError("at least one topic is needed")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if extra:
        opts.update(extra)
    return opts


def topic_stream(
    spark: SparkSession,
    topics: list[str],
    bootstrap_servers: str | None = None,
    path: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of the records of ``topics``.

    With ``bootstrap_servers`` the records come from the broker. With
    ``path`` they come from Parquet files in the connector's row shape; a
    file stream always starts with the files already there, so
    ``starting_offsets`` only applies to the broker. So do ``options``, which
    hold further settings of the subscription, such as ``kafka.group.id`` or
    ``kafka.security.protocol``.
    """
    if bootstrap_servers:
        opts = kafka_options(bootstrap_servers, topics, starting_offsets, max_offsets_per_trigger, options)
        return spark.readStream.format("kafka").options(**opts).load().select(*TOPIC_COLUMNS)
    if not path:
        raise ValueError("either bootstrap_servers or path is needed")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic").isin(list(topics))).select(*TOPIC_COLUMNS)
