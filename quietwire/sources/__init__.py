"""Scans and sinks for the message log and the two rule changelogs."""

from quietwire.sources.logs import (
    BLOCK_LOG,
    CHANGELOG_SCHEMA,
    MESSAGE_LOG,
    MESSAGE_LOG_SCHEMA,
    TERM_LOG,
    read_changelog,
    read_logs,
    read_message_log,
    stream_changelog,
    stream_message_log,
    table_path,
    write_records,
)

__all__ = [
    "BLOCK_LOG", "CHANGELOG_SCHEMA", "MESSAGE_LOG", "MESSAGE_LOG_SCHEMA", "TERM_LOG",
    "read_changelog", "read_logs", "read_message_log", "stream_changelog",
    "stream_message_log", "table_path", "write_records",
]
