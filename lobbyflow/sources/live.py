"""Live sources that mirror the stored tables' schemas, so that the same jobs run on either."""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lobbyflow.session import create_local_dataframe

# Maximum number of partitions supported when packing a partition and an offset into one id.
_MAX_PARTITIONS = 1 << 16

# Sentinel that Spark's Kafka source uses for a partition's earliest offset.
_EARLIEST_OFFSET = -2

_REGISTRY_TIMEOUT_SECONDS = 30


def build_kafka_options(
    servers: str, topic: str, offsets: Mapping[int, int | None] | None = None
) -> dict[str, str]:
    """Build Kafka source options that start at ``offsets``, defaulting to the earliest offset.

    If given, ``offsets`` must include every partition of the topic. It applies only to the
    first run; restarts resume from the checkpoint.
    """
    starting_offsets = {
        str(partition): _EARLIEST_OFFSET if offset is None else offset
        for partition, offset in (offsets or {}).items()
    }
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": (
            json.dumps({topic: starting_offsets}) if starting_offsets else "earliest"
        ),
    }


def to_wire_frames(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to wire frames. ``frame_id`` is unique and increases within a partition."""
    return kafka_df.selectExpr(
        f"offset * {_MAX_PARTITIONS} + partition AS frame_id",
        "timestamp AS appended_at",
        "value AS payload",
    )


def log_positions(frames: DataFrame) -> DataFrame:
    """Extract the ``topic_partition`` and ``log_offset`` that `to_wire_frames` packed into each ``frame_id``."""
    return frames.selectExpr(
        f"frame_id % {_MAX_PARTITIONS} AS topic_partition",
        f"frame_id div {_MAX_PARTITIONS} AS log_offset",
    )


def kafka_frames(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a Kafka topic as a stream of wire frames. Requires the ``spark-sql-kafka-0-10`` package."""
    return to_wire_frames(spark.readStream.format("kafka").options(**options).load())


def registry_schemas(spark: SparkSession, url: str) -> DataFrame:
    """Fetch each ``schema_id`` and its ``definition`` from the schema registry endpoint ``url``/schemas."""
    with urllib.request.urlopen(
        f"{url.rstrip('/')}/schemas", timeout=_REGISTRY_TIMEOUT_SECONDS
    ) as response:
        definitions = {entry["id"]: entry["schema"] for entry in json.load(response)}
    return create_local_dataframe(
        spark, definitions.items(), "schema_id BIGINT, definition STRING"
    )


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a stream with one ``line`` per row, preserving any trailing CR.

    The source is either ``tcp://HOST:PORT`` or a folder into which completed text files are moved.
    A socket cannot be replayed, so lines sent while the job is down are lost.
    """
    address = urllib.parse.urlsplit(source)
    if address.scheme == "tcp":
        lines_df = (
            spark.readStream.format("socket")
            .options(host=address.hostname, port=address.port)
            .load()
        )
    else:
        lines_df = spark.readStream.text(source, lineSep="\n")
    return lines_df.selectExpr("make_valid_utf8(value) AS line")
