"""Join and ranking helpers that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
)

from framewise.session import core_count

# Maximum row count for broadcasting a narrow table (a few numeric columns).
MAX_BROADCAST_ROWS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in a group by.

    Null-safe join keys also force a separate shuffle on each side, even one that was just
    aggregated by those keys. Adaptive execution needs that shuffle to split a skewed partition.
    This is why group totals are joined back to their rows here rather than computed with a window.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute per-group aggregates and join them back to each row."""
    return null_safe_join(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is small enough."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def fan_out(members: DataFrame, items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join every member of a group to all of the group's items, such as a query's functions.

    The output is far larger than the inputs, which adaptive execution cannot predict, so each
    group's members are salted across all cores. Items are replicated only for the salt values
    present in their group, so the number of replicas never exceeds the output row count.
    """
    n_cores = core_count(members.sparkSession)
    join_keys = [*keys, "_salt"]
    salted = members.withColumn("_salt", pmod(F.hash(*members.columns), lit(n_cores)))
    replicated = null_safe_join(items, salted.select(*join_keys).distinct(), keys)
    return (
        salted.repartition(n_cores, *join_keys)
        .join(replicated.repartition(n_cores, *join_keys), join_keys)
        .drop("_salt")
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in each task before the shuffle, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_computed_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each expression only once per row.

    With ``withColumns``, the optimizer may inline an expensive expression into every filter and
    array lambda that references it. Generator output is never inlined this way.
    """
    values = inline(array(struct(*columns.values()))).alias(*columns)
    replaced = [rows[name] for name in rows.columns if name in columns]
    return rows.select("*", values).drop(*replaced)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the core count if the DataFrame has fewer partitions than cores."""
    n_cores = core_count(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], size_expr: Column, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    ``size_expr`` is the aggregate that computes the group size to compare against ``max_size``.
    """
    oversized = (
        rows.groupBy(*keys)
        .agg(size_expr.alias("_size"))
        .filter(col("_size") > max_size)
    )
    if oversized.isEmpty():
        return rows, None
    return null_safe_join(rows, oversized, keys, "left_anti"), null_safe_join(
        rows, oversized, keys, "left_semi"
    )
