"""Readers: history tables, landed responses and broker topics, in batch or as streams."""

from skymetrics.sources.tables import read_table, stream_table, table_path
from skymetrics.sources.topics import read_topics, stream_topics

__all__ = ["read_table", "stream_table", "table_path", "read_topics", "stream_topics"]
