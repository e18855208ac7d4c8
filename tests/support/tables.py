"""Helpers for writing small input tables."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lobbyflow.sources import tables
from lobbyflow.sources.tables import InputTable

REGISTERED = "PlayerRegistered"
ONLINE = "PlayerOnline"
OFFLINE = "PlayerOffline"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_player_id(index: int) -> str:
    """Return a deterministic synthetic player ID."""
    return f"{index:08x}-abcd-4ef0-8000-{index:012x}"


class DataFolder:
    """A directory of input tables to which files can be appended. Timestamps are given in epoch microseconds."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._modified = count(int(time.time()) - 3600)
        self._record_ids = count(1)
        for table in tables.INPUT_TABLES:
            Path(table.path(self.path)).mkdir(parents=True)

    def add(self, table: InputTable, rows: Iterable[tuple]) -> None:
        """Atomically add one Parquet file with a later modification time than all previous files."""
        schema = pa.schema(
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, table.schema.split(","))
        )
        mtime = next(self._modified)
        temp_path = Path(table.path(self.path)) / "_draft"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            temp_path,
        )
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(temp_path.with_name(f"{mtime}.parquet"))

    def add_records(self, *records: tuple[str | None, int | None, str | None]) -> None:
        """Append (name, event time, player ID) records to topic partition 0, with arrival times one second apart."""
        rows = [
            (record_id, 0, record_id, record_id * 1_000_000, *record)
            for record, record_id in zip(records, self._record_ids)
        ]
        self.add(tables.TOPIC_RECORDS, rows)
