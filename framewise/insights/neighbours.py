"""Approximate nearest-neighbour search over series, using MinHash LSH to avoid a cross join."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    ln,
    log2,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from framewise.operators.relational import (
    null_safe_join,
    top_k_per_group,
    with_group_aggregates,
)
from framewise.schema import FUNCTION_COLUMN, SERIES_KEYS
from framewise.sources.scratch import stage

# Number of MinHash values that must match in each LSH band. Narrow bands improve recall for series
# with only distant neighbours, and wide bands isolate the closest among many similar series.
BAND_WIDTHS = (1, 1, 1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 3, 4, 4, 4, 4, 6, 6, 8, 8)

# Approximate maximum number of functions per chunk of a function set.
CHUNK_SIZE = 10_000


def _chunk_count(size: Column, piece_size: int) -> Column:
    """Return a power-of-two chunk count, so each chunk of a larger set maps to one of a smaller set."""
    return F.pow(2, greatest(ceil(log2(size / piece_size)), lit(0))).cast("bigint")


def _shared_functions(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return function hashes found in multiple series, with their series and log-scaled frequency."""
    shared_counts = members.groupBy("member").count().filter(col("count") > 1)
    return null_safe_join(
        null_safe_join(members, shared_counts, ["member"]), sizes, SERIES_KEYS
    ).select(
        struct("size", *SERIES_KEYS).alias("series"),
        "member",
        floor(16 * ln("count")).alias("commonness"),
    )


def _assign_lsh_buckets(shared_functions: DataFrame) -> DataFrame:
    """Return one row per series and band, with its LSH bucket and mean log function frequency."""
    seeds = range(sum(BAND_WIDTHS))
    minhashes = (expr(f"min(hash(member, {seed})) AS min_{seed}") for seed in seeds)
    band_hashes = (
        xxhash64(lit(end), *(f"min_{seed}" for seed in seeds[end - width : end]))
        for end, width in zip(accumulate(BAND_WIDTHS), BAND_WIDTHS, strict=True)
    )
    mean_log_frequency = (F.sum("commonness") / col("series.size")).alias("typicality")
    signatures = shared_functions.groupBy("series").agg(mean_log_frequency, *minhashes)
    return signatures.select(
        "series", "typicality", explode(array(*band_hashes)).alias("bucket")
    )


def _candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each series with its buckets' representatives, as the structs ``smaller`` and ``larger``.

    The representative (``hub``) is the series whose functions are most frequent on average, since
    rare ones only lower its similarity to the others. The pair count is thus linear in bucket size.
    """
    representative = max_by(
        "series", struct("typicality", xxhash64("bucket", "series"))
    ).alias("hub")
    return (
        with_group_aggregates(buckets, ["bucket"], representative)
        .filter("series != hub")
        .selectExpr("least(series, hub) AS smaller", "greatest(series, hub) AS larger")
        .distinct()
    )


def _jaccard_similarity(
    pairs: DataFrame, chunks: DataFrame, piece_size: int
) -> DataFrame:
    """Compute each pair's exact Jaccard similarity by intersecting their sets chunk by chunk."""
    larger = null_safe_join(
        pairs, chunks.toDF("larger", "piece", "of_larger"), ["larger"]
    )
    smaller_chunk_id = col("piece") % _chunk_count(col("smaller.size"), piece_size)
    smaller = chunks.toDF("smaller", "piece", "of_smaller")
    intersection_size = F.sum(F.size(array_intersect("of_larger", "of_smaller")))
    union_size = col("smaller.size") + col("larger.size") - intersection_size
    return (
        null_safe_join(
            larger.withColumn("piece", smaller_chunk_id), smaller, ["smaller", "piece"]
        )
        .groupBy("smaller", "larger")
        .agg((intersection_size / union_size).alias("similarity"))
    )


def approx_nearest_series(
    samples: DataFrame, piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find each series' approximate nearest neighbour by Jaccard similarity of function sets.

    Candidates come from MinHash buckets and are then scored exactly. The neighbour is null if none
    was found.
    """
    named_samples = samples.filter(isnotnull(FUNCTION_COLUMN))
    members = stage(
        named_samples.select(
            *SERIES_KEYS, xxhash64(FUNCTION_COLUMN).alias("member")
        ).distinct()
    )
    sizes = stage(members.groupBy(*SERIES_KEYS).agg(count("*").alias("size")))
    chunk_id = pmod("member", _chunk_count(col("series.size"), piece_size))
    chunks = stage(
        _shared_functions(members, sizes)
        .withColumn("piece", chunk_id)
        .repartition("series", "piece")
        .groupBy("series", "piece")
        .agg(collect_list(struct("member", "commonness")).alias("shared"))
    )
    pairs = _candidate_pairs(
        stage(_assign_lsh_buckets(chunks.select("series", inline("shared"))))
    )
    neighbours = (
        _jaccard_similarity(
            pairs, chunks.select("series", "piece", "shared.member"), piece_size
        )
        .filter("similarity > 0")
        .selectExpr(
            "stack(2, smaller, larger, larger, smaller) AS (own, near)", "similarity"
        )
        .selectExpr(
            *(f"own.{key}" for key in SERIES_KEYS),
            *(f"near.{key} AS near_{key}" for key in SERIES_KEYS),
            "similarity",
        )
    )
    order = [desc("similarity"), "near_query_name", "near_test_id"]
    nearest = top_k_per_group(neighbours, SERIES_KEYS, order, 1, "place").drop("place")
    return sizes.select(*SERIES_KEYS).join(nearest, list(SERIES_KEYS), "left")
