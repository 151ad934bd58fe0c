"""Reading sorted rows in Arrow batches, one group of equal keys at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterable[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and the row at which each group starts.

    ``key`` is a column of longs by which the rows are sorted.  The last group
    of a batch waits for the rows that may follow in the next one.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        waits = bool(waiting) and waiting[-1].column(key)[-1].as_py() == keys[0]
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waits and not len(ends):
            waiting.append(batch)
            continue
        cut = int(ends[-1]) if len(ends) else 0
        if waiting or cut:
            yield marked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), key)
        waiting = [batch.slice(cut)]
    if waiting:
        yield marked(pa.Table.from_batches(waiting), key)


def marked(table: pa.Table, key: int) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
