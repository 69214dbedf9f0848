"""Word splitting as the text jobs share it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Cuts sorted batches of number-keyed rows into one table per run of equal keys, holding one run at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows - 1, bool)
        for column in values:
            changes |= column[1:] != column[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        if held and last != tuple(column[0] for column in values):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
        last = tuple(column[-1] for column in values)
    if held:
        yield pa.Table.from_batches(held)
