"""Vectorized processing of many small groups per call."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blocktime.functions.keys import sort_prefix

CHUNK_ROWS = 200_000


def map_whole_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply `func` to chunks of complete groups, avoiding the overhead of one call per small group.

    `func` receives the chunk and a zero-based group id for each row. Each group must already be in a single
    partition, and `group_keys` must not contain nulls.
    """

    def assign_group_ids(chunk: pa.Table) -> np.ndarray:
        key_changes = [
            pc.not_equal(chunk[key][1:], chunk[key][:-1]).to_numpy()
            for key in group_keys
        ]
        return np.concatenate(
            ([0], np.cumsum(np.logical_or.reduce(key_changes), dtype=np.int64))
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        n_new_rows = 0
        for batch in batches:
            buffer.append(batch)
            n_new_rows += batch.num_rows
            if n_new_rows >= chunk_rows:
                chunk = pa.Table.from_batches(buffer)
                group_ids = assign_group_ids(chunk)
                last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
                if last_group_start:
                    yield from func(
                        chunk[:last_group_start], group_ids[:last_group_start]
                    ).to_batches()
                buffer = chunk[last_group_start:].to_batches()
                n_new_rows = 0
        if buffer:
            chunk = pa.Table.from_batches(buffer)
            yield from func(chunk, assign_group_ids(chunk)).to_batches()

    return rows.sortWithinPartitions(sort_prefix(group_keys), *group_keys).mapInArrow(
        process_partition, schema
    )
