"""Walk through sorted Arrow batches group by group, and join rows of a group locally."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that hold whole groups of a sorted partition, and where groups start.

    Many small groups come in one batch; a group cut by a batch's end waits for
    its rest.
    """
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if rest and keys[0] == last and keys[-1] == last:
            rest.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        ready = pa.Table.from_batches([*rest, batch.slice(0, cut)])
        if ready.num_rows:
            yield _with_starts(ready, key)
        rest, last = [batch.slice(cut)], keys[-1]
    if rest:
        yield _with_starts(pa.Table.from_batches(rest), key)


def _with_starts(table: pa.Table, key: str) -> tuple[pa.RecordBatch, np.ndarray]:
    batch = table.combine_chunks().to_batches()[0]
    keys = batch.column(key).to_numpy(zero_copy_only=False)
    return batch, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


class Forest:
    """Union-find over 0 .. n-1 whose roots are the smallest members."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up
        return self.root

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the sets of each pair (a[i], b[i])."""
        while True:
            root = self.roots()
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
