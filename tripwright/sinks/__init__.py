"""Sinks: the date-partitioned curated dataset, report folders and a SQL warehouse."""

from tripwright.sinks.curated import (
    ConcurrentChangeError,
    IncompleteOutputError,
    compact_curated,
    read_curated,
    replace_delivery,
    restate_days,
    write_curated,
)

__all__ = [
    "ConcurrentChangeError",
    "IncompleteOutputError",
    "compact_curated",
    "read_curated",
    "replace_delivery",
    "restate_days",
    "write_curated",
]
