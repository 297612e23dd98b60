"""Sources: stored tables (bounded or replayed as streams), text lines, message bus
records and number sequences."""

from eventide.sources.tables import SCHEMAS, read_table, stream_table
from eventide.sources.text import read_text_lines, stream_text_lines
from eventide.sources.bus import decode_bus_records, read_bus_topic
from eventide.sources.sequence import sequence_source

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "read_text_lines",
    "stream_text_lines",
    "decode_bus_records",
    "read_bus_topic",
    "sequence_source",
]
