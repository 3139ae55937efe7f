"""Bounded memory for functions that return much for each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22


def in_slices(batches: Iterable[pa.Array], size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same texts or lists in arrays of about ``size`` bytes or entries, or of
    one value that is longer, so that the results for a whole batch never
    stand in memory at once."""
    for batch in batches:
        lengths = pc.list_value_length(batch) if pa.types.is_list(batch.type) else pc.binary_length(batch)
        ends = np.cumsum([0, *lengths.fill_null(0).to_pylist()])
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
