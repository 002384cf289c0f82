"""Writers of preference rows: file folders, the search index (live or as bulk files), console."""

from staylens.sinks.console import ConsoleSink, TeeSink, console_writer
from staylens.sinks.files import BatchFolderSink, latest_per_key, read_batches, start_file_stream
from staylens.sinks.search import (
    INDEX,
    BulkFileSink,
    SearchIndexSink,
    bulk_lines,
    bulk_text,
    read_bulk_documents,
    read_bulk_index,
    with_replay_id,
)

__all__ = [
    "INDEX", "BatchFolderSink", "BulkFileSink", "ConsoleSink", "SearchIndexSink", "TeeSink", "bulk_lines",
    "bulk_text", "console_writer", "latest_per_key", "read_batches", "read_bulk_index",
    "read_bulk_documents", "start_file_stream", "with_replay_id",
]
