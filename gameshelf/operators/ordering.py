"""Running totals, lags and run detection for ordered groups that are too large for one task.

A plain window sends an entire group, or the entire table if ungrouped, to a single task. This module instead
range-partitions the rows into partitions of roughly equal size, evaluates the window within each partition,
and carries over each group's state from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gameshelf.sources.scratch import snapshot

NamedColumns = Mapping[str, Column]

_PARTITION_ID_COLUMN = "_slice"


def with_running_totals_and_lags(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: NamedColumns | None = None,
    previous: NamedColumns | None = None,
) -> DataFrame:
    """Add running totals and lagged values within each group.

    Each entry in ``totals`` adds the sum of its expression over the preceding rows (0 for the first row).
    Each entry in ``previous`` adds the value of its expression on the previous row (null for the first row).
    ``order_cols`` sort ascending and must have no ties within a group. Negate a numeric column to sort descending.
    """
    totals, previous = totals or {}, previous or {}
    partitioned_df, num_partitions = _range_partition(df, group_cols, order_cols)
    window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(*order_cols)
    windowed_df = partitioned_df.repartitionById(
        num_partitions, _PARTITION_ID_COLUMN
    ).withColumns(_build_window_columns(window, totals, previous))
    if num_partitions == 1:
        return windowed_df.drop(_PARTITION_ID_COLUMN)

    offsets_df = _compute_partition_offsets(
        partitioned_df, group_cols, order_cols, totals, previous
    )
    joined_df = windowed_df.withColumns(
        {"_group": _group(group_cols), "_opens": F.row_number().over(window) == 1}
    ).join(F.broadcast(offsets_df), [_PARTITION_ID_COLUMN, "_group"], "left")
    carry = F.col("_carry")
    return joined_df.select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(carry[name], F.lit(0))).alias(name)
            for name in totals
        ),
        *(
            F.when(F.col("_opens"), carry[name]).otherwise(F.col(name)).alias(name)
            for name in previous
        ),
    )


def find_run_starts(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, until: str
) -> DataFrame:
    """Return the first row of each run of consecutive equal ``value_col`` values in a group, using null-safe equality.

    The new column named by ``until`` holds the ``order_col`` value at which the group's next run starts, or null for
    the last run. ``order_col`` must be non-null and unique within a group. The lag and the lead share one sort.
    """
    partitioned_df, num_partitions = _range_partition(df, group_cols, [order_col])
    window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(order_col)
    rows_df = partitioned_df.repartitionById(num_partitions, _PARTITION_ID_COLUMN)
    state = F.struct(value_col)
    previous_state = F.lag(state).over(window)
    next_start = F.lead(order_col).over(window)
    if num_partitions > 1:
        boundaries_df = _compute_boundary_states(
            partitioned_df, group_cols, order_col, state
        )
        rows_df = rows_df.withColumn("_group", _group(group_cols)).join(
            F.broadcast(boundaries_df), [_PARTITION_ID_COLUMN, "_group"], "left"
        )
        previous_state = F.coalesce(previous_state, "_state_before")
        next_start = F.coalesce(next_start, "_next_start")
    run_starts_df = rows_df.withColumn(
        "_starts", ~state.eqNullSafe(previous_state)
    ).filter("_starts")
    return run_starts_df.select(*df.columns, next_start.alias(until))


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the range-partitioned rows tagged with their partition ID, and the number of partitions."""
    # Spark resamples the range bounds on every evaluation, so materialize the result to keep partitions stable.
    partitioned_df = snapshot(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _PARTITION_ID_COLUMN, F.spark_partition_id()
        )
    )
    # Each partition is stored as either a scratch table file or a checkpoint partition.
    return partitioned_df, len(partitioned_df.inputFiles()) or max(
        partitioned_df.rdd.getNumPartitions(), 1
    )


def _group(group_cols: Sequence[str]) -> Column:
    """Return a single non-null group key, even when there are no group columns."""
    return F.struct(*group_cols) if group_cols else F.lit(0)


def _build_window_columns(
    window: WindowSpec, totals: NamedColumns, previous: NamedColumns
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
            for name, expr in totals.items()
        },
        **{name: F.lag(expr).over(window) for name, expr in previous.items()},
    }


def _compute_partition_offsets(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: NamedColumns,
    previous: NamedColumns,
) -> DataFrame:
    """Compute the totals and lagged values carried over from preceding partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    keyed_df = partitioned_df.withColumn("_group", _group(group_cols))
    boundary_groups_df = keyed_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.array(F.min("_group"), F.max("_group")).alias("_edge_groups")
    )
    boundary_rows_df = keyed_df.join(
        F.broadcast(boundary_groups_df), _PARTITION_ID_COLUMN
    ).filter(F.array_contains("_edge_groups", F.col("_group")))
    partition_aggs_df = boundary_rows_df.groupBy(_PARTITION_ID_COLUMN, "_group").agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
        *(
            F.max_by(expr, F.struct(*order_cols)).alias(name)
            for name, expr in previous.items()
        ),
    )
    carry_exprs = _build_window_columns(
        Window.partitionBy("_group").orderBy(_PARTITION_ID_COLUMN),
        {name: F.col(name) for name in totals},
        {name: F.col(name) for name in previous},
    )
    carry = F.struct(*(expr.alias(name) for name, expr in carry_exprs.items()))
    return partition_aggs_df.select(
        _PARTITION_ID_COLUMN, "_group", carry.alias("_carry")
    )


def _compute_boundary_states(
    partitioned_df: DataFrame, group_cols: Sequence[str], order_col: str, state: Column
) -> DataFrame:
    """Compute the state before each partition and the next run start after it, for its first and last groups.

    Three rows are enough to summarize a partition: its first row, its last row, and the first row at which the
    group or state changes.
    """
    row = F.struct(
        _group(group_cols).alias("_group"),
        F.col(order_col).alias("at"),
        state.alias("state"),
    )
    rows_df = partitioned_df.select(_PARTITION_ID_COLUMN, row.alias("row"))
    first_rows_df = rows_df.groupBy(_PARTITION_ID_COLUMN).agg(
        F.min("row").alias("first")
    )
    differs_from_first = F.col("row").dropFields("at") != F.col("first").dropFields(
        "at"
    )
    summary_rows = F.array_compact(
        F.array(
            F.min("row"), F.min(F.when(differs_from_first, F.col("row"))), F.max("row")
        )
    )
    summary_df = (
        rows_df.join(F.broadcast(first_rows_df), _PARTITION_ID_COLUMN)
        .groupBy(_PARTITION_ID_COLUMN)
        .agg(F.array_distinct(summary_rows).alias("rows"))
    )

    sort_key = F.col("at")
    group_window = Window.partitionBy("_group")
    summary_df = summary_df.select(_PARTITION_ID_COLUMN, F.inline("rows")).withColumn(
        "before", F.lag("state").over(group_window.orderBy(sort_key))
    )
    following_window = group_window.orderBy(sort_key.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = summary_df.withColumn(
        "next",
        F.min(F.when(~F.col("state").eqNullSafe(F.col("before")), sort_key)).over(
            following_window
        ),
    )
    return summary_df.groupBy(_PARTITION_ID_COLUMN, "_group").agg(
        F.min_by("before", sort_key).alias("_state_before"),
        F.max_by("next", sort_key).alias("_next_start"),
    )
