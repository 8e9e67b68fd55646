"""Fault injection helpers that simulate job crashes and corrupt files."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_on_call(target_class: type, method_name: str, name: str):
    """Patch the method to raise `SimulatedCrash` whenever its first argument equals `name`."""
    original = getattr(target_class, method_name)

    def wrapper(self, first_arg, *args, **kwargs):
        if first_arg == name:
            raise SimulatedCrash
        return original(self, first_arg, *args, **kwargs)

    return patch.object(target_class, method_name, wrapper)


def corrupt_file(path: Path) -> None:
    """Write a file that cannot be opened as Parquet."""
    path.write_text("this is not parquet")


def corrupt_column(path: Path, column: str) -> None:
    """Corrupt a column chunk so that the Parquet file still opens but reading `column` fails."""
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(0).column(metadata.schema.names.index(column))
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
