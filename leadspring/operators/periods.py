"""Validity periods (SCD Type 2) and point-in-time lookups for values that change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspring.operators.joins import anti_join, semi_join, salted_join, union_all
from leadspring.operators.rows import filter_not_null, shared
from leadspring.operators.running import RunningAggregate, with_running_aggregates
from leadspring.sources.scratch import materialize

# Only keys with at most this many states use a direct range join.
MAX_DIRECT_JOIN_STATES = 32


def to_periods(
    states: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive equal states into periods ``valid_from`` <= t < ``valid_to``.

    ``states`` has one row per key and time. Equality is null-safe, and the last period is open-ended.
    """
    current_state = F.struct(*state_cols)
    states = with_running_aggregates(
        shared(states.select(key, time_col, *state_cols)),
        [key],
        time_col,
        {
            "_before": RunningAggregate(
                F.max, F.struct(time_col, current_state.alias("state"))
            )
        },
        exclusive=True,
    )
    changes = states.filter(~current_state.eqNullSafe(F.col("_before.state")))
    changes = shared(
        changes.select(key, F.col(time_col).alias("valid_from"), *state_cols)
    )
    next_start = {"valid_to": RunningAggregate(F.min, "valid_from")}
    periods = with_running_aggregates(
        changes, [key], "valid_from", next_start, backwards=True, exclusive=True
    )
    return periods.select(key, "valid_from", "valid_to", *state_cols)


def sum_by_state(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    measures: Sequence[str],
    max_direct_join_states: int = MAX_DIRECT_JOIN_STATES,
) -> DataFrame:
    """Replace each row's ``time_col`` with its key's state as of that time, and sum ``measures``.

    A group may be returned as several partial sums, which the caller must aggregate. ``states`` has
    one row per key and time. Most keys have few states and use a range join. That join would be
    quadratic for a hot key with many states, so its rows are pre-aggregated per timestamp, unioned
    with its state changes and forward-filled.
    """
    states = materialize(states.select(key, time_col, state_col))
    hot_keys = (
        states.groupBy(key).count().filter(F.col("count") > max_direct_join_states)
    )
    hot_keys = hot_keys.select(key, F.lit(True).alias("_is_crowded"))
    has_hot_keys = not hot_keys.isEmpty()
    periods = _with_period_bounds(
        anti_join(states, hot_keys, key) if has_hot_keys else states, key, time_col
    )
    join_condition = F.expr(
        f"_is_crowded OR _start <= {time_col} AND (_end IS NULL OR {time_col} < _end)"
    )
    group_cols = [name for name in df.columns if name not in (time_col, *measures)]
    partial_sums = (
        salted_join(df, union_all([periods, hot_keys]), key, "left", join_condition)
        .groupBy(
            *group_cols,
            state_col,
            F.when(F.col("_is_crowded"), F.col(time_col)).alias(time_col),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    if not has_hot_keys:
        return partial_sums.drop(time_col)

    partial_sums = materialize(partial_sums)
    changes = semi_join(states, hot_keys, key).withColumn(
        "_change", F.struct(time_col, state_col)
    )
    timeline = union_all([filter_not_null(partial_sums, time_col), changes])
    filled = with_running_aggregates(
        timeline, [key], time_col, {"_latest": RunningAggregate(F.max, "_change")}
    )
    filled = filled.filter("_change IS NULL").withColumn(
        state_col, F.col(f"_latest.{state_col}")
    )
    return (
        partial_sums.filter(F.isnull(time_col))
        .unionByName(filled.select(*partial_sums.columns))
        .drop(time_col)
    )


def _with_period_bounds(states: DataFrame, key: str, time_col: str) -> DataFrame:
    period_end = F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
    return states.withColumn("_end", period_end).withColumnRenamed(time_col, "_start")
