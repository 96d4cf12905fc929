"""Order-dependent operations that scale to large or skewed keys.

A plain window function sends all rows of a key to one task. These operations split the ordered rows into blocks,
usually days, and process them in parallel. Only one or two rows per block are needed to carry the result across
block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from voltyard.functions.clock import MINUTES_PER_DAY, minute_interval
from voltyard.operators.joins import union_by_name

# An aggregate that can be reapplied to its own partial results, such as ``sum``, ``min`` or ``max``.
MergeableAggregate = Callable[[str], Column]


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    columns: Sequence[str],
    aggregate: MergeableAggregate = F.sum,
) -> DataFrame:
    """Replace ``columns`` with their running aggregate per key, up to and including the current row.

    Rows are ordered by ``block``, then by ``order``. The input is read twice, so checkpoint it if it is expensive.
    """
    with_blocks = df.withColumns({"_block": block, "_carried": lit(False)})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name in columns))
        .withColumns(
            {
                **{name: aggregate(name).over(preceding_blocks) for name in columns},
                "_carried": lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(with_blocks, carry_over)
        .withColumns({name: aggregate(name).over(running_window) for name in columns})
        .filter(~col("_carried"))
        .drop("_block", "_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``block`` and then by ``order``."""
    return with_running_aggregate(
        df.withColumn(name, lit(1).cast("long")), keys, block, order, [name]
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to the latest right row with the same key as of its timestamp. Unmatched rows get nulls.

    ``forward`` matches the earliest right row from that timestamp onward instead; ``inclusive`` allows equal
    timestamps to match. The two sides must share only the join keys, and neither timestamp may be null.
    """
    left_tagged = left.withColumns({"_time": col(left_time), "_probe": lit(True)})
    value_columns = [name for name in right.columns if name not in (*keys, right_time)]
    right_tagged = right.select(
        *keys,
        col(right_time).alias("_time"),
        lit(False).alias("_probe"),
        struct(right_time, *value_columns).alias("_match"),
    )
    day = unix_date(to_date("_time"))
    matched = with_running_aggregate(
        union_by_name(left_tagged, right_tagged),
        keys,
        block=-day if forward else day,
        order=[
            desc("_time") if forward else asc("_time"),
            asc("_probe") if inclusive else desc("_probe"),
        ],
        columns=["_match"],
        aggregate=F.min if forward else F.max,
    )
    return matched.filter("_probe").select(*left.columns, "_match.*")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    max_gap_minutes: float,
    aggregates: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Sessionize consecutive rows with the same state, at most ``max_gap_minutes`` apart, into maximal runs.

    A row with a null state belongs to no run and ends the preceding one. Returns one row per run with the keys,
    the state, ``run_start``, ``run_end``, ``run_rows`` and the aggregated value of each column in ``aggregates``.
    """
    if max_gap_minutes >= MINUTES_PER_DAY:
        raise ValueError(
            "runs are stitched from day to day, so the gap must be shorter than a day"
        )
    max_gap = minute_interval(max_gap_minutes)
    run_aggs = [
        aggregate(name).alias(name)
        for name, aggregate in {
            "run_start": F.min,
            "run_end": F.max,
            "run_rows": F.sum,
            **(aggregates or {}),
        }.items()
    ]

    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    previous_time = lag(time_col).over(day_window)
    daily_runs = (
        df.withColumn("_day", to_date(time_col))
        .withColumns(
            {
                "_continues": (lag(state_col).over(day_window) == col(state_col))
                & (col(time_col) <= previous_time + max_gap),
                "_opens_day": previous_time.isNull(),
                "_closes_day": lead(time_col).over(day_window).isNull(),
                "run_start": col(time_col),
                "run_end": col(time_col),
                "run_rows": lit(1),
            }
        )
        .filter(col(state_col).isNotNull())
        .withColumn(
            "_piece", count_if(~col("_continues").eqNullSafe(True)).over(day_window)
        )
        .groupBy(*keys, "_day", "_piece", state_col)
        .agg(
            *run_aggs,
            bool_or("_opens_day").alias("_opens_day"),
            bool_or("_closes_day").alias("_closes_day"),
        )
    )

    # Only runs at a day boundary can merge. They share the null ``_lane`` partition; the rest stay partitioned by day.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
    continues_previous = (
        col("_opens_day")
        & lag("_closes_day").over(merge_window)
        & (lag(state_col).over(merge_window) == col(state_col))
        & (col("run_start") <= lag("run_end").over(merge_window) + max_gap)
    )
    return (
        daily_runs.withColumn(
            "_lane", when(~col("_opens_day") & ~col("_closes_day"), col("_day"))
        )
        .withColumn("_continues", continues_previous)
        .withColumn(
            "_run", count_if(~col("_continues").eqNullSafe(True)).over(merge_window)
        )
        .groupBy(*keys, "_lane", "_run", state_col)
        .agg(*run_aggs)
        .drop("_lane", "_run")
    )
