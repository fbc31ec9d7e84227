"""Writers: history tables, per-batch table partitions and broker topics."""

from skymetrics.sinks.tables import append_table, write_batch_partition, write_complete_table, write_jdbc
from skymetrics.sinks.topics import publish

__all__ = ["append_table", "write_batch_partition", "write_complete_table", "write_jdbc", "publish"]
