"""Structured Streaming jobs and incremental loads. Each stream follows one of two patterns.

- Counts, min/max values and sketches that late data may still update run as update-mode
  aggregations, and their changed rows are upserted into a table (`aggregates`).
- Order-dependent processing cannot use per-key state, which would route a hot key through a single
  task, and windows that are finalized should bypass the state store when they are part of a
  backlog. These streams are landed in Parquet and processed as batch DataFrames (`landing`).
"""
