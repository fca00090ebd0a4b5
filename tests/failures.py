"""Fault injection helpers for interrupting a job mid-write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from shelfcast.sources.folders import Folder


class Interrupted(Exception):
    """A failure that is made up for the test."""


@contextmanager
def interrupted_at(table: str) -> Iterator[None]:
    """Fail writes in or below a folder named ``table``, leaving the data files without a ``_SUCCESS`` marker."""
    original_write_table = Folder.write_table

    def write_or_fail(folder: Folder, *args: object) -> DataFrame:
        written_df = original_write_table(folder, *args)
        if table in Path(folder.path).parts:
            (Path(folder.path) / "_SUCCESS").unlink()
            raise Interrupted(folder.path)
        return written_df

    with patch.object(Folder, "write_table", write_or_fail):
        yield
