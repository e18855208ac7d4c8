"""The input tables and their declared schemas.

Each table is stored in the data folder as ``NAME.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lobbyflow.storage import HadoopPath


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like `read`, but fail fast on a schema mismatch instead of filling missing columns with nulls."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
            for field in StructType.fromDDL(self.schema)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return self.read(spark, data_dir)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream that also picks up files added later.

        By default a micro-batch reads all pending files, so a backlog may be stored in
        any order. With ``files_per_batch``, files are read oldest first and must have been
        written in row order.
        """
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if HadoopPath.of(spark, self.path(data_dir)).is_file():
            # The streaming file source accepts a single file only as a glob pattern.
            return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")
        return reader.parquet(self.path(data_dir))


TOPIC_RECORDS = InputTable(
    "topic_records",
    "record_id BIGINT, topic_partition BIGINT, log_offset BIGINT, arrived_at TIMESTAMP,"
    " record_name STRING, event_time_ms BIGINT, player_id STRING",
)
CONSUMER_COMMITS = InputTable(
    "consumer_commits",
    "commit_id BIGINT, group_name STRING, topic_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP",
)
WIRE_FRAMES = InputTable(
    "wire_frames", "frame_id BIGINT, appended_at TIMESTAMP, payload BINARY"
)
RECORD_SCHEMAS = InputTable(
    "record_schemas",
    "schema_id BIGINT, subject STRING, version_no INT, definition STRING",
)
TEXT_FILES = InputTable(
    "text_files",
    "file_id BIGINT, file_path STRING, uploaded_at TIMESTAMP, content STRING",
)
SOCKET_LINES = InputTable(
    "socket_lines", "line_id BIGINT, received_at TIMESTAMP, line STRING"
)
KEYED_VALUES = InputTable(
    "keyed_values", "seq_no BIGINT, stream_key BIGINT, stream_value BIGINT"
)
DOCUMENTS = InputTable("documents", "doc_id BIGINT, text STRING, lang STRING")

INPUT_TABLES = (
    TOPIC_RECORDS,
    CONSUMER_COMMITS,
    WIRE_FRAMES,
    RECORD_SCHEMAS,
    TEXT_FILES,
    SOCKET_LINES,
    KEYED_VALUES,
    DOCUMENTS,
)
