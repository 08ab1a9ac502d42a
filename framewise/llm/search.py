"""Exact top-k maximum inner product search using a Voronoi kNN join (Lu et al., 2012).

Vectors are mapped onto the unit sphere, where a higher inner product means a shorter distance.
Queries and data are partitioned by nearest pivot. Per-cell statistics bound the distance from a
pivot to its queries' neighbours, and each data row is replicated only to the query groups whose
search radius covers it. Each group is then searched independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from framewise.llm.arrays import to_list_array, enumerate_groups, prefix_sums
from framewise.llm.training import bounded_sample
from framewise.operators.relational import top_k_per_group
from framewise.session import core_count, task_count
from framewise.sources.scratch import stage

# Floating-point tolerance for distances on the unit sphere. Scores are computed exactly.
_TOLERANCE = 1e-6
_SAMPLE_PER_PIVOT, _PIVOT_STEPS = 32, 5
_MAX_SCORES_PER_BATCH = 1 << 21
_SQUARED_NORM = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component x to floor(scale * x), or null if x is null, non-finite or too large."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return F.transform(embedding, quantize_component)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate by id and add norms, dropping nulls and vectors whose scores could overflow."""
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    rows = rows.filter(col("vec_id").isNotNull() & (expr(_SQUARED_NORM) < 2.0**63))
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return stage(rows.withColumn("norm", sqrt(expr(_SQUARED_NORM))))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width``.

    Truncation is safe because the dropped components would only be multiplied by zeros.
    """
    row_idx, col_idx = enumerate_groups(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = pc.list_flatten(
        vectors
    ).to_numpy()[in_bounds]
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphericalTransform:
    """The MIPS-to-kNN transform of Bachrach et al. (2014) for a given dimension and max norm."""

    width: int
    norm: float

    def lift(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        points = np.pad(
            _to_matrix(vectors, self.width).astype(np.float64), ((0, 0), (0, 1))
        )
        if are_queries:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= max(self.norm, 1)
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points


@dataclass(frozen=True)
class _Cells:
    """The Voronoi cells defined by a set of pivots."""

    sphere: _SphericalTransform
    pivots: np.ndarray

    @classmethod
    def fit(
        cls, data: DataFrame, transform: _SphericalTransform, n_pivots: int
    ) -> "_Cells":
        """Fit pivots with k-means on a bounded sample. Pivots affect performance, not results."""
        sample = bounded_sample(data, "vec_id", _SAMPLE_PER_PIVOT * n_pivots).toArrow()
        points = transform.lift(sample["vector"], are_queries=False)
        pivots = points[:n_pivots]
        for _ in range(_PIVOT_STEPS):
            nearest = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.stack(
                [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
            )
        return cls(transform, pivots)

    def distances(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        """Return the distance from each vector to each pivot."""
        return _pairwise_distances(self.sphere.lift(vectors, are_queries), self.pivots)

    def assign(self, rows: DataFrame, are_queries: bool) -> DataFrame:
        """Add columns for each row's cell and its distance to that cell's pivot."""

        @arrow_udf("cell long, distance double")
        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = self.distances(vectors, are_queries)
            columns = [distances.argmin(axis=1), distances.min(axis=1)]
            return pa.StructArray.from_arrays(columns, ["cell", "distance"])

        return rows.withColumn("home", find_nearest_pivot("vector")).select(
            "vec_id", "vector", "home.*"
        )

    def summarise(
        self, queries: DataFrame, data: DataFrame, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's query count and the kNN search radius around its pivot.

        By the triangle inequality, if k rows lie within d of a pivot and its queries within r, then
        each query's k nearest rows lie within d + r of the query and within d + 2r of the pivot.
        """
        nearest = top_k_per_group(
            self.assign(data, False), ["cell"], ["distance"], k, "rank"
        )
        nearest = nearest.select("cell", "distance").toArrow()
        pivot_distances = _pairwise_distances(self.pivots, self.pivots)[
            :, nearest["cell"].to_numpy()
        ]
        bounds = np.sort(pivot_distances + nearest["distance"].to_numpy(), axis=1)
        kth_bound = (
            bounds[:, k - 1] if len(nearest) >= k else np.full(len(self.pivots), np.inf)
        )
        query_counts = np.zeros(len(self.pivots), np.int64)
        search_radii = np.full(len(self.pivots), -np.inf)
        cell_stats = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, radius in cell_stats.collect():
            query_counts[cell], search_radii[cell] = (
                count,
                kth_bound[cell] + 2 * radius + _TOLERANCE,
            )
        return query_counts, search_radii

    def group(self, query_counts: np.ndarray, group_size: int) -> np.ndarray:
        """Merge nearby cells, up to ``group_size`` queries, and return each cell's group id."""
        groups = np.full(len(query_counts), -1)
        for seed_cell, distances in enumerate(
            _pairwise_distances(self.pivots, self.pivots)
        ):
            if groups[seed_cell] < 0:
                distances[seed_cell] = -1
                unassigned = np.flatnonzero(groups < 0)
                unassigned = unassigned[np.argsort(distances[unassigned])]
                n_cells = np.searchsorted(
                    np.cumsum(query_counts[unassigned]), group_size, side="right"
                )
                groups[unassigned[: max(n_cells, 1)]] = groups.max() + 1
        return groups

    def groups_in_reach(self, groups: np.ndarray, search_radii: np.ndarray) -> Column:
        """Return the query groups whose search radius covers each data row's ``vector`` column."""
        membership = np.eye(groups.max() + 1, dtype=np.float32)[groups]

        @arrow_udf("array<long>")
        def find_candidate_groups(vectors: pa.Array) -> pa.Array:
            in_range = (
                self.distances(vectors, are_queries=False) <= search_radii
            ) @ membership > 0
            return to_list_array(
                np.nonzero(in_range)[1], prefix_sums(in_range.sum(axis=1))
            )

        return find_candidate_groups("vector")


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining))
    )


def _search_top_k(
    queries: pa.Table, data: pa.Table, width: int, k: int
) -> Iterator[list[np.ndarray]]:
    """Yield batches of query_id, vec_id and score for each query's top k matches."""
    if not queries or not data:
        return
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(data["vector"], width)
    # Doubles are much faster, and exact as long as no sum exceeds 2^53.
    if (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * width
        < 2**53
    ):
        left = left.astype(np.float64)
        right = right.astype(np.float64)
    batch_size = max(_MAX_SCORES_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        scores = left[start : start + batch_size] @ right.T
        query_idx, data_idx = _top_k_indices(scores, k)
        yield [
            query_ids[start + query_idx],
            data_ids[data_idx],
            scores[query_idx, data_idx].astype(np.int64),
        ]


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[{index_col}]")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count - 1))


def _deal(
    queries: DataFrame, data: DataFrame, cells: _Cells, k: int, block_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Partition queries into groups and blocks, and replicate data to the blocks that need it.

    Returns the queries, the data and the total block count. A group has multiple blocks only when
    a single cell holds more than ``block_rows`` queries.
    """
    queries = stage(cells.assign(queries, are_queries=True))
    query_counts, search_radii = cells.summarise(queries, data, k)
    groups = cells.group(query_counts, block_rows)
    n_blocks = np.ceil(np.bincount(groups, query_counts) / block_rows).astype(np.int64)
    queries = queries.select(
        "vec_id", "vector", _lookup_by_index(groups, "cell").alias("part")
    )
    data = data.drop("norm").withColumn(
        "part", explode(cells.groups_in_reach(groups, search_radii))
    )
    n_blocks_col = _lookup_by_index(n_blocks, "part")
    return (
        queries.withColumn("block", pmod(xxhash64("vec_id"), n_blocks_col)),
        data.withColumn("block", _explode_range(n_blocks_col)),
        int(n_blocks.sum()),
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    n_pivots: int = 128,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product, or all rows if there are fewer.

    Both DataFrames require vec_id and vector, an integer array such as `quantize` returns. The
    output columns are query_id, rank (1-based), vec_id and score. Ties are broken by smallest
    vec_id, and self-matches (same vec_id) are excluded. Pivots are fitted on a sample of 32 rows
    per pivot. Each task holds about ``block_values`` query components and as many data components,
    regardless of skew across cells.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm
    overflows a long. Short vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically largest vector.
    """
    spark = data.sparkSession
    queries, data = _prepare_vectors(queries), _prepare_vectors(data)
    n_rows, width, max_norm = data.agg(
        F.count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    if n_rows == 0:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    # Search for k + 1 neighbours throughout, since one of them may be a self-match.
    cells = _Cells.fit(data, _SphericalTransform(width, max_norm), n_pivots)
    block_rows = max(block_values // max(width, k), 1)
    queries, data, n_blocks = _deal(queries, data, cells, k + 1, block_rows)
    n_slices = math.ceil(max(n_rows / block_rows, core_count(spark) / max(n_blocks, 1)))
    queries = queries.withColumn("slice", _explode_range(lit(n_slices)))
    data = data.withColumn("slice", pmod(xxhash64("vec_id"), n_slices))

    def search_block(query_block: pa.Table, data_slice: pa.Table) -> pa.Table:
        schema = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))
        batches = _search_top_k(query_block, data_slice, width, k + 1)
        return pa.Table.from_batches(
            (pa.record_batch(batch, schema) for batch in batches), schema
        )

    keys = ["part", "block", "slice"]
    n_tasks = task_count(spark)
    queries, data = (
        df.repartition(n_tasks, *keys).groupBy(*keys) for df in (queries, data)
    )
    candidates = queries.cogroup(data).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    candidates = candidates.filter("query_id != vec_id")
    top_k = top_k_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
