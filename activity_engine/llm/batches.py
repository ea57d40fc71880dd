"""Arrow batches in sizes that keep a Python worker small."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that a worker turns into one result batch.
BATCH_ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
