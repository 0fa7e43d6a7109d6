"""Sinks: text lines, one text file per window, keyed report lines, the console."""

from tickwise.sinks.files import (pair_line, read_window_files, to_console, window_file_rows, write_lines,
                                  write_window_files)

__all__ = ["pair_line", "write_lines", "window_file_rows", "write_window_files", "read_window_files",
           "to_console"]
