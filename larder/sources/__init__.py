"""Readers with declared schemas, and the table sinks jobs write to."""

from larder.sources.raw import RAW_SCHEMAS, read_csv, read_raw

__all__ = [
    "RAW_SCHEMAS",
    "read_csv",
    "read_raw",
]
