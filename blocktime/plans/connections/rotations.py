"""Infer daily aircraft rotations to trace propagated delays to their root cause.

The records have no tail numbers, so rotations are inferred from the timetable. A through flight, whose number
continues from its arrival airport, keeps its aircraft. Every other departure is assigned the carrier's
available aircraft that most recently became ready at that airport (LIFO).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktime.functions.clock import with_non_null_times
from blocktime.functions.conditions import COMPLETED, LATE_MINUTES, all_not_null
from blocktime.operators.prefix_sums import with_running_level
from blocktime.operators.sequences import find_chain_roots, consecutive_pairs
from blocktime.operators.skew import HOT_KEY_ROWS, hot_key_condition
from blocktime.operators.versions import get_latest_versions
from blocktime.plans.connections.transfers import pair_consecutive_legs
from blocktime.schema import FLIGHT_KEY
from blocktime.sources.tables import read_flights
from blocktime.tuning import dealt_by_size
from blocktime.workspace import materialize

FLIGHTS_PER_TASK = 300_000

_CARRIER_DAY_KEY = ["flightdate", "uniquecarrier"]
_STATION_DAY_KEY = [*_CARRIER_DAY_KEY, "airport"]


def infer_rotations(
    flights: DataFrame,
    min_turn: int = 20,
    max_ground: int = 240,
    task_rows: int = FLIGHTS_PER_TASK,
) -> DataFrame:
    """Return the latest version of each completed flight with its rotation, leg number and delay cause.

    `min_turn` is the minimum turnaround between flight numbers and `max_ground` the maximum ground time, in minutes.
    `rotation_id` is the record ID of the rotation's first leg. `inherited_delay` is the part of a departure delay
    attributable to the previous leg's late arrival. When it is positive, `first_cause_id` identifies the leg
    where the delay originated, which may be any number of legs earlier.

    Every step is local to a carrier-day, so flights are shuffled once on that key into tasks of about `task_rows`
    rows. Only carrier-days that exceed that size are split across tasks and reshuffled at each step.
    """
    flights = flights.filter(all_not_null(*FLIGHT_KEY))
    is_hot = hot_key_condition(flights, _CARRIER_DAY_KEY, task_rows)
    non_skewed = dealt_by_size(
        flights if is_hot is None else flights.filter(~is_hot),
        task_rows,
        *_CARRIER_DAY_KEY,
    )
    rotations = _build_rotations(non_skewed, min_turn, max_ground, hot_rows=None)
    if is_hot is None:
        return rotations
    return rotations.unionByName(
        _build_rotations(
            flights.filter(is_hot), min_turn, max_ground, min(task_rows, HOT_KEY_ROWS)
        )
    )


def _build_rotations(
    flights: DataFrame, min_turn: int, max_ground: int, hot_rows: int | None
) -> DataFrame:
    """Link flights into rotations and attribute their delays.

    If `hot_rows` is `None`, each carrier-day must already be in one partition, and all steps run in a single pass.
    Otherwise, each step scans its input several times to split hot keys, so that input is materialized first.
    """

    def checkpoint_if_skewed(df: DataFrame) -> DataFrame:
        return df if hot_rows is None else materialize(df)

    latest = with_non_null_times(
        get_latest_versions(flights).filter(COMPLETED), "sched_arr"
    )
    legs = checkpoint_if_skewed(
        latest.select(
            "record_id", *FLIGHT_KEY, "sched_dep", "sched_arr", "depdelay", "arrdelay"
        )
    )
    events = checkpoint_if_skewed(
        _build_ground_events(
            pair_consecutive_legs(legs, hot_rows, keep_all=True), min_turn, max_ground
        )
    )
    levels = checkpoint_if_skewed(_with_inventory_levels(events, hot_rows))
    links = checkpoint_if_skewed(
        _with_delay_causes(
            _match_turnarounds(levels, max_ground - min_turn, hot_rows), min_turn
        )
    )
    return find_chain_roots(
        links, _CARRIER_DAY_KEY if hot_rows is None else None, ["rotation_", "delay_"]
    ).selectExpr(
        "node AS record_id",
        *FLIGHT_KEY,
        "rotation_start AS rotation_id",
        "rotation_steps + 1 AS leg_no",
        "previous_id",
        "depdelay",
        "inherited_delay",
        "if(inherited_delay > 0, delay_start, NULL) AS first_cause_id",
    )


def _build_ground_events(pairs: DataFrame, min_turn: int, max_ground: int) -> DataFrame:
    """Build an event for every departure and for every arrival that makes an aircraft available.

    `minute` is the departure time or the time the aircraft is ready. `inbound` is the aircraft's arriving leg;
    on departures, it is set only for through flights.
    """
    return (
        pairs.selectExpr(
            "*",
            f"linked AND later.sched_dep - earlier.sched_arr BETWEEN 1 AND {max_ground:d} AS kept",
            "struct(earlier.record_id, earlier.sched_arr, earlier.arrdelay) AS landed",
        )
        .selectExpr(
            *_CARRIER_DAY_KEY,
            f"""stack(2, later.origin, later.sched_dep, true, later.record_id, if(kept, landed, NULL),
                         struct(flightnum, later.dest, later.depdelay),
                         if(kept, NULL, earlier.dest), earlier.sched_arr + {min_turn:d}, false, earlier.record_id,
                         landed, NULL) AS (airport, minute, leaves, record_id, inbound, outbound)""",
        )
        .filter(all_not_null("airport"))
    )


def _with_inventory_levels(events: DataFrame, hot_rows: int | None) -> DataFrame:
    """Add the inventory `level` at which each event adds or removes an available aircraft; null if it does neither."""
    delta = F.expr("int(inbound IS NOT NULL) - int(leaves)")
    events = with_running_level(
        events,
        _STATION_DAY_KEY,
        ["minute", "leaves", "record_id"],
        delta,
        "level",
        hot_rows,
    )
    return events.withColumn("level", F.when(delta != 0, F.expr("level + int(leaves)")))


def _match_turnarounds(
    levels: DataFrame, max_wait: int, hot_rows: int | None
) -> DataFrame:
    """Return each leg with its previous leg as `before`, matching unassigned arrivals and departures in LIFO order.

    A departure matches the latest unmatched arrival, so the two are consecutive events at the same inventory level.
    """
    events = levels.withColumn("moment", F.expr("2 * minute + int(leaves)"))
    pairs = consecutive_pairs(
        events,
        [*_STATION_DAY_KEY, "level"],
        "moment",
        "record_id",
        hot_rows,
        keep_first=True,
    )
    is_turnaround = (
        f"NOT earlier.leaves AND later.minute - earlier.minute <= {max_wait:d}"
    )
    return pairs.filter("later.leaves").selectExpr(
        "later.record_id AS node",
        *_CARRIER_DAY_KEY,
        "airport AS origin",
        "later.outbound.*",
        "later.minute AS sched_dep",
        f"if({is_turnaround}, earlier.inbound, later.inbound) AS before",
    )


def _with_delay_causes(legs: DataFrame, min_turn: int) -> DataFrame:
    """Link each leg to its previous leg as `rotation_parent`, and as `delay_parent` if it inherits a delay."""
    overrun = f"before.sched_arr + before.arrdelay + {min_turn:d} - sched_dep"
    inherited_delay = f"if(depdelay >= {LATE_MINUTES}, greatest(least(depdelay, before.arrdelay, {overrun}), 0), 0)"
    return (
        legs.withColumns(
            dict.fromkeys(["previous_id", "rotation_parent"], F.col("before.record_id"))
        )
        .withColumn(
            "inherited_delay", F.expr(f"if(before IS NULL, 0, {inherited_delay})")
        )
        .withColumn(
            "delay_parent", F.expr("if(inherited_delay > 0, previous_id, NULL)")
        )
        .drop("before", "sched_dep")
    )


def aircraft_rotation_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely aircraft rotations and trace each propagated delay to its root cause."""
    return infer_rotations(read_flights(spark, data_dir))
