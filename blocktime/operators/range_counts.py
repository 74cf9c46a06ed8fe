"""Count the matches of a range join between two event types without materializing the pairs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktime.operators.groups import CHUNK_ROWS, map_whole_groups
from blocktime.operators.skew import HOT_KEY_ROWS, hot_key_condition
from blocktime.tuning import dealt_by_size

EVENTS_PER_TASK = 750_000

_BLOCK_MINUTES = 1440


def count_followers(
    events: DataFrame,
    keys: Sequence[str],
    gap_range: tuple[int, int],
    min_actual_gap: int,
    chunk_rows: int = CHUNK_ROWS,
    task_rows: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Count the leader-follower pairs per key whose planned gap in minutes is within `gap_range`, inclusive.

    `events` must have non-null `keys`, `planned` and `actual` times in minutes, and a `follows` flag that
    is false for leaders. Returns `n_pairs` and `n_close`, the number of those pairs in which the follower's
    actual time is less than `min_actual_gap` minutes after the leader's.

    Events are binned into one-day blocks and repartitioned into tasks of about `task_rows` events. Duplicates
    are aggregated, so a block has one row per key, minute and delay regardless of flight volume. The cost
    scales with the number of events rather than the number of pairs.
    """
    low, high = gap_range

    def block_expr(lookback_minutes: int) -> str:
        return f"floor((planned - {lookback_minutes:d}) / {_BLOCK_MINUTES})"

    # Replicate each follower to every block that may contain one of its leaders.
    blocks = f"explode(if(follows, sequence({block_expr(high)}, {block_expr(low)}), array({block_expr(0)}))) AS block"
    events = events.selectExpr(
        *keys, "planned", "actual", "follows", blocks
    ).withColumns(
        {
            name: F.expr(f"{name} - block * {_BLOCK_MINUTES}")
            for name in ("planned", "actual")
        }
    )
    events = _repartition_and_count(events, [*keys, "block"], task_rows)

    def count_chunk(chunk: pa.Table, group_ids: np.ndarray) -> pa.Table:
        planned, actual, follows, weight = (
            chunk[n].to_numpy() for n in ("planned", "actual", "follows", "count")
        )
        sort_key = group_ids * (_BLOCK_MINUTES + high - low) + planned
        order = np.flatnonzero(follows)[np.argsort(sort_key[follows], kind="stable")]
        is_leader = ~follows
        start = np.searchsorted(sort_key[order], sort_key[is_leader] + low, "left")
        stop = np.searchsorted(sort_key[order], sort_key[is_leader] + high, "right")
        cum_weights = _prefix_sums(weight[order])
        n_pairs = cum_weights[stop] - cum_weights[start]
        n_close = _weight_below(
            actual[order],
            weight[order],
            start,
            stop,
            actual[is_leader] + min_actual_gap,
        )
        leaders = chunk.select([*keys, "count"]).filter(is_leader)
        return (
            leaders.append_column("in_band", [n_pairs])
            .append_column("close", [n_close])
            .filter(n_pairs > 0)
        )

    schema = events.selectExpr(*keys, "count", "0L AS in_band", "0L AS close").schema
    leader_counts = map_whole_groups(
        events, [*keys, "block"], count_chunk, schema, chunk_rows
    )
    return leader_counts.groupBy(*keys).agg(
        F.expr("sum(count * in_band) AS n_pairs"),
        F.expr("sum(count * close) AS n_close"),
    )


def _repartition_and_count(
    events: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame:
    """Return the distinct events with their `count`, partitioned by `keys`.

    Most events are unique, so map-side aggregation would keep a task's entire input in memory. Only hot keys
    are pre-aggregated, which prevents their duplicates from being shuffled to a single task.
    """
    weighted = events.withColumn("count", F.lit(1))
    is_hot = hot_key_condition(events, keys, min(task_rows, HOT_KEY_ROWS))
    if is_hot is not None:
        weighted = weighted.filter(~is_hot).unionByName(
            events.filter(is_hot).groupBy(*events.columns).count()
        )
    return (
        dealt_by_size(weighted, task_rows, *keys)
        .groupBy(*events.columns)
        .agg(F.sum("count").alias("count"))
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))


def _weight_below(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Sum the weights of the values below `limit` in each range `start:stop`.

    Uses a wavelet matrix, vectorized over all ranges. Each step handles one rank bit, most significant first.
    """
    distinct_values, ranks = np.unique(values, return_inverse=True)
    limit = np.searchsorted(distinct_values, limit)
    total = np.zeros(len(limit), np.int64)
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        cum_zeros, cum_zero_weights = _prefix_sums(is_zero), _prefix_sums(
            weights * is_zero
        )
        limit_bit_set = (limit >> bit) & 1 == 1
        total += limit_bit_set * (cum_zero_weights[stop] - cum_zero_weights[start])
        start, stop = (
            np.where(
                limit_bit_set, cum_zeros[-1] + idx - cum_zeros[idx], cum_zeros[idx]
            )
            for idx in (start, stop)
        )
        order = np.argsort(~is_zero, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return total
