"""Declared schemas, readers and writers for logs, text files and the counts topic."""

from keyflux.sources.schemas import LOG_SCHEMA, COUNT_TOPIC_SCHEMA, LINES_SCHEMA, TOPIC_SCHEMA, SchemaMismatch, check_schema
from keyflux.sources.logs import read_log, land_log, read_lines, read_count_topic, stream_log, table_path
from keyflux.sources.sinks import write_table, write_lines, append_log, append_records, next_seq
from keyflux.sources import kafka

__all__ = [
    "LOG_SCHEMA", "COUNT_TOPIC_SCHEMA", "LINES_SCHEMA", "TOPIC_SCHEMA", "SchemaMismatch", "check_schema",
    "read_log", "land_log", "read_lines", "read_count_topic", "stream_log", "table_path",
    "write_table", "write_lines", "append_log", "append_records", "next_seq", "kafka",
]
