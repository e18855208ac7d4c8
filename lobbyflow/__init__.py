"""Batch and streaming Spark jobs over a game's player events, chat lines and keyed values."""

__version__ = "0.2.0"
