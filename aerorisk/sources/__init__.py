"""Readers and decoders of the landed tables, and the sinks the jobs write to."""

from aerorisk.sources.polls import decode_position_polls, parse_polls, quarantine_position_polls
from aerorisk.sources.snapshots import latest_snapshot_file, latest_snapshot_records, snapshot_files
from aerorisk.sources.tables import read_table, read_table_stream, table_path
from aerorisk.sources.topics import (
    decodable_enriched,
    decode_enriched_messages,
    decode_flight_messages,
    quarantine_messages,
    unique_messages,
)
from aerorisk.sources.weather import decode_weather_responses

__all__ = [
    "decodable_enriched",
    "decode_enriched_messages",
    "decode_flight_messages",
    "decode_position_polls",
    "decode_weather_responses",
    "latest_snapshot_file",
    "latest_snapshot_records",
    "parse_polls",
    "quarantine_messages",
    "quarantine_position_polls",
    "read_table",
    "read_table_stream",
    "snapshot_files",
    "table_path",
    "unique_messages",
]
