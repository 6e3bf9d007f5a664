"""Record sources and sinks: message-log envelopes in files or Kafka topics."""

from stormline.sources.records import (
    ALERTS_TOPIC,
    ENVELOPE_SCHEMA,
    READINGS_TOPIC,
    distinct_records,
    read_records,
    read_table,
    stream_records,
    table_path,
)

__all__ = [
    "ALERTS_TOPIC", "ENVELOPE_SCHEMA", "READINGS_TOPIC", "distinct_records", "read_records",
    "read_table", "stream_records", "table_path",
]
