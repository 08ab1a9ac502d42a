"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
)

from framewise.llm.words import WORD_PATTERN
from framewise.sources.scratch import stage

_PLACEMENT_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "capacity": pa.int32(), "offset": pa.int32()}
)
_RESULT_SCHEMA = "doc_id long, piece int, start long, n_tokens int, sequence_id long, capacity int, offset int"


def sequence_costs(
    capacities: Sequence[int], overhead: float = 128, attention_parity: float = 32768
) -> dict[int, float]:
    """Estimate the training cost, in tokens, of each sequence length.

    The cost is the sum of a fixed overhead, the length, and a quadratic attention term that equals
    the linear term at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity
        for length in capacities
    }


DEFAULT_COSTS = sequence_costs((512, 1024, 2048, 4096))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN))


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack pieces in input order and return (bin index, bin capacity, offset) for each.

    Each piece goes to the open bin with the least free space that fits it, regardless of capacity.
    If none fits, a new bin is opened with the lowest per-token cost among the capacities that are
    large enough. Finally, each bin is resized to the cheapest capacity that fits its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins, loads, placements = [], [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size,))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space, bin_id = next(c for c in by_unit_cost if c >= size), len(loads)
            loads.append(0)
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [next(c for c in by_cost if c >= load) for load in loads]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def _split_long_documents(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    """Split documents longer than ``max_length`` into pieces, leaving the rest whole."""
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    pieces = doc_lengths.select("*", posexplode(starts).alias("piece", "start"))
    n_tokens = least(col("length") - col("start"), lit(max_length)).cast("int")
    return pieces.select("doc_id", "piece", "start", n_tokens.alias("n_tokens"))


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack documents into training sequences, assigning a position to every token.

    ``docs`` requires a doc_id column, ``length`` is each row's token count, and ``costs`` maps the
    allowed sequence lengths to their costs. Pieces are hash-partitioned into shards of about
    ``shard_pieces``. Each shard is packed by `pack_best_fit` in descending length order, with ties
    broken by doc_id. The result is independent of the input partitioning.

    Returns one row per piece: doc_id, piece (0-based), start (within the document), n_tokens,
    sequence_id, capacity and offset (within the sequence). A document with a null or non-positive
    length yields one row with 0 tokens and no sequence. Duplicate rows and rows with a null doc_id
    are packed like any other.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "There must be at least one sequence length, and all must be positive"
        )
    costs = dict(costs)
    length = greatest(length.cast("long"), lit(0)).alias("length")
    pieces = _split_long_documents(
        docs.select(col("doc_id").cast("long"), length), max(costs)
    )
    piece_counts = stage(pieces.groupBy(*pieces.columns).count())
    n_shards = math.ceil(
        (piece_counts.agg(F.sum("count")).first()[0] or 1) / shard_pieces
    )

    # Distribute duplicate rows round-robin across shards to avoid skew.
    salts = sequence(lit(0), least("count", lit(n_shards)) - 1)
    shard_id = pmod(F.hash("doc_id", "piece", "n_tokens") + col("turn"), n_shards)
    sharded_pieces = piece_counts.withColumn("turn", explode(salts)).select(
        shard_id.cast("int").alias("shard"),
        expr(f"(count - turn + {n_shards - 1}) div {n_shards}").alias("copies"),
        *pieces.columns,
    )
    columns = pieces.columns

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        row_indices = [
            i for i, n in enumerate(shard["copies"].to_pylist()) for _ in range(n)
        ]
        shard = shard.select(columns).take(row_indices)
        sizes = [size for size in shard["n_tokens"].to_pylist() if size]
        first_id = key[0].as_py()
        placements = [
            (first_id + n * n_shards, *rest) for n, *rest in pack_best_fit(sizes, costs)
        ]
        placements += [(None, None, None)] * (len(shard) - len(sizes))
        for field, values in zip(_PLACEMENT_SCHEMA, zip(*placements)):
            shard = shard.append_column(field, pa.array(values, field.type))
        return shard

    shards = sharded_pieces.repartitionById(n_shards, "shard").groupBy("shard")
    return shards.applyInArrow(pack_shard, _RESULT_SCHEMA)
