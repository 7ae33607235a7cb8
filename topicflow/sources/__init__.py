"""Sources and sinks: topic tables, keyed-line files, de-duplication of re-deliveries,
quarantine and keyed-value outputs."""

from topicflow.sources.sinks import write_keyed_values, write_with_quarantine
from topicflow.sources.topics import (
    ARRIVAL_ORDER,
    distinct_records,
    read_keyed_lines,
    read_table,
    read_topic,
    read_topic_stream,
    split_keyed_lines,
    table_path,
)

__all__ = [
    "ARRIVAL_ORDER",
    "distinct_records",
    "read_keyed_lines",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "split_keyed_lines",
    "table_path",
    "write_keyed_values",
    "write_with_quarantine",
]
