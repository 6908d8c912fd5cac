"""Readers and writers: text folders, line tables, tab-separated output, typed tables."""

from linework.sources.lines import (
    LINE_SCHEMA,
    read_line_stream,
    read_line_table,
    read_lines,
    read_table,
    read_text_stream,
)
from linework.sources.tables import (
    append_new_files,
    append_part,
    committed_parts,
    read_loaded,
    read_parts,
    table_exists,
    write_table,
)
from linework.sources.text_sink import (
    guard_overwrite,
    write_error_if_exists,
    write_keys,
    write_lines,
    write_overwrite,
    write_pairs,
    write_single_file,
)

__all__ = [
    "LINE_SCHEMA",
    "append_new_files",
    "append_part",
    "committed_parts",
    "guard_overwrite",
    "read_line_stream",
    "read_line_table",
    "read_lines",
    "read_loaded",
    "read_parts",
    "read_table",
    "read_text_stream",
    "table_exists",
    "write_error_if_exists",
    "write_keys",
    "write_lines",
    "write_overwrite",
    "write_pairs",
    "write_single_file",
    "write_table",
]
