"""Rows that no other row beats on several columns at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def unbeaten_places(values: np.ndarray) -> np.ndarray:
    """Places of the rows of ``values`` that no other row beats.

    A row beats another when it is at least as high everywhere and higher somewhere.
    """
    # A row's beaters have larger sums, or after rounding equal ones and larger values, so
    # they come before it.
    order = np.lexsort([*-values.T[::-1], -values.sum(axis=1)])
    kept = np.zeros(0, dtype=np.int64)
    for place in order:
        own = values[place]
        best = values[kept]
        if not (np.all(best >= own, axis=1) & np.any(best > own, axis=1)).any():
            kept = np.append(kept, place)
    return kept


def _prune(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            values = np.stack([rows[c].fill_null(0.0).to_numpy() for c in columns], axis=1)
            held = rows.take(unbeaten_places(values))
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return prune


def unbeaten(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` that no other row beats on the numeric ``columns``; null counts as 0.

    Every partition first drops what its own rows beat; a single task then compares what
    is left.  Equal rows stay together.
    """
    local = df.mapInArrow(_prune(columns), df.schema)
    return local.repartition(1).mapInArrow(_prune(columns), df.schema)
