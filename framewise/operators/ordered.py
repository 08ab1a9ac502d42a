"""Running aggregates and exact medians over groups of any size.

A window sorts each group in one task, and ``percentile`` holds each group's values in memory. These
operators instead range-partition the data into equal-sized slices, regardless of group boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from framewise.operators.relational import with_group_aggregates
from framewise.sources.scratch import stage


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group; null for the first row.

    ``order`` must be unique within a group. Each aggregate is a pair such as ``(F.sum, "cost")``,
    whose function must be able to merge its own partial results: sum, min or max. Each slice of a
    group is prefixed with a carry row holding the aggregates of all earlier slices, so the only
    window that spans a whole group processes just one row per slice.
    """
    if not keys:
        # Use a constant key because Spark warns about unpartitioned windows, even on small inputs.
        single_group = rows.withColumn("_group", lit(0))
        return with_preceding_aggregates(
            single_group, ["_group"], order, **aggregates
        ).drop("_group")

    partitioned = stage(
        rows.repartitionByRange(*keys, order).withColumn("_slice", spark_partition_id())
    ).withColumns({name: col(column) for name, (_, column) in aggregates.items()})

    def aggregate_preceding(
        partition_keys: Sequence[str], *ordering: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*ordering)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    slice_no = row_number().over(Window.partitionBy(*keys).orderBy("_slice"))
    carry_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns({**aggregate_preceding(keys, "_slice"), "_carried": slice_no > 1})
        .filter("_carried")
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding([*keys, "_slice"], desc_nulls_last("_carried"), order)
        )
        .filter(isnull("_carried"))
        .drop("_slice", "_carried")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median of a non-null column, averaging the middle two for even counts."""
    histogram = rows.groupBy(*keys, value_col).agg(count("*").alias("_times"))
    cumulative = with_preceding_aggregates(
        histogram, keys, col(value_col), _below=(F.sum, "_times")
    )
    with_group_size = with_group_aggregates(
        cumulative, keys, F.sum("_times").alias("_size")
    )
    n_below = coalesce("_below", lit(0))
    is_middle_value = col("_size").between(2 * n_below, 2 * (n_below + col("_times")))
    return (
        with_group_size.filter(is_middle_value)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
