"""Sources: the landed Parquet tables, text files, sockets and in-memory pairs."""

from tickwise.sources.tables import read_table, stream_table
from tickwise.sources.lines import from_pairs, read_lines, socket_lines, stream_lines

__all__ = ["read_table", "stream_table", "read_lines", "stream_lines", "socket_lines", "from_pairs"]
