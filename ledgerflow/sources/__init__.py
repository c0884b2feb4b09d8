"""Table scans and sinks, message decoding and encoding, synthetic input."""

from ledgerflow.sources.messages import decode_messages, encode_messages, split_decoded
from ledgerflow.sources.synthetic import generate_transactions
from ledgerflow.sources.tables import (
    read_bronze,
    read_messages,
    read_table,
    run_folder,
    stream_path,
    table_path,
    workspace_root,
    write_table,
)

__all__ = [
    "decode_messages",
    "encode_messages",
    "generate_transactions",
    "read_bronze",
    "read_messages",
    "read_table",
    "run_folder",
    "split_decoded",
    "stream_path",
    "table_path",
    "workspace_root",
    "write_table",
]
