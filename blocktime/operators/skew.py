"""Hot key detection and broadcast or salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from blocktime.tuning import repartition_without_coalescing
from blocktime.workspace import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20
HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1000
_SALTS = 256


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], hot_rows: int | None = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with roughly `hot_rows` rows or more, or `None` if there are none.

    Hot keys are detected by sampling, which affects only work distribution, never results. At most 1,000 keys
    are selected, so any key excluded by this cap holds less than 0.1% of the rows. If the data is known to have
    no hot keys, pass `hot_rows=None` to skip the scan.
    """
    if hot_rows is None:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_hash = F.xxhash64(*keys)
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .count()
    )
    hot_keys = (
        counts.filter(f"count >= {hot_rows * fraction}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hashes = [row.key_hash for row in hot_keys.collect()]
    return key_hash.isin(hashes) if hashes else None


def materialize_sized(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame with a flat schema and return it with its estimated in-memory size in bytes."""
    string_sizes = [
        f"coalesce(octet_length({f.name}), 0)"
        for f in rows.schema
        if isinstance(f.dataType, StringType)
    ]
    row_size = " + ".join([f"{16 * (len(rows.columns) + 1)}L", *string_sizes])
    materialized, metrics = materialize_with_metrics(
        rows, size=F.expr(f"coalesce(sum({row_size}), 0)")
    )
    return materialized, metrics["size"]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a fact table to a smaller, derived lookup table whose size is not known in advance.

    The lookup is materialized and measured first. If it fits in `broadcast_bytes`, it is broadcast to avoid
    shuffling the facts; otherwise the join is salted. `how` must be inner, left, left_semi or left_anti.
    """
    return join_sized_lookup(
        facts, *materialize_sized(lookup), keys, how, broadcast_bytes
    )


def join_sized_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Like `join_lookup`, but reuse a table from `materialize_sized`, or a subset of one, across several joins."""
    if lookup_bytes <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates lookup rows only for those keys."""
    return salted_join_with_hot_keys(
        facts, lookup, keys, hot_key_condition(facts, keys, hot_rows), how
    )


def salted_join_with_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Like `salted_join`, but take a precomputed `hot_key_condition` for facts that are joined repeatedly."""
    if is_hot is None:
        return facts.join(lookup, list(keys), how)
    facts, lookup = _with_salt(facts, lookup, is_hot, "salt")
    return _join_on_salts(facts, lookup, keys, ["salt"], how)


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Run an inner join that salts hot keys on either side. Keys hot on both sides use every salt combination."""
    is_hot_left, is_hot_right = (
        hot_key_condition(side, keys, hot_rows) for side in (left, right)
    )
    left, right = _with_salt(left, right, is_hot_left, "left_salt")
    right, left = _with_salt(right, left, is_hot_right, "right_salt")
    return _join_on_salts(left, right, keys, ["left_salt", "right_salt"], "inner")


def _with_salt(
    skewed: DataFrame, lookup: DataFrame, is_hot: Column | None, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot row of `skewed` and replicate hot rows of `lookup` per salt. Other rows get salt 0.

    The salt is derived from the row values and partition ID, so it is deterministic across task retries.
    """
    n_salts = F.lit(1) if is_hot is None else F.when(is_hot, _SALTS).otherwise(1)
    hash_cols = [
        column
        for column, dtype in skewed.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    seed = (
        F.spark_partition_id()
        if is_hot is None
        else F.when(is_hot, F.hash(F.spark_partition_id(), *hash_cols))
    )
    salt = F.pmod(F.coalesce(seed, F.lit(0)), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return skewed.withColumn(name, salt), lookup.withColumn(name, all_salts)


def _join_on_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: list[str],
    how: str,
) -> DataFrame:
    salted_key = [*keys, *salt_cols]
    return (
        repartition_without_coalescing(left, *salted_key)
        .join(repartition_without_coalescing(right, *salted_key), salted_key, how)
        .drop(*salt_cols)
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on `columns`."""
    return [left[name].eqNullSafe(right[name]) for name in columns]
