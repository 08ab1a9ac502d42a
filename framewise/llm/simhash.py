"""Near-duplicate document detection using SimHash (Charikar, 2002) and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into equal-sized blocks, so a large cluster
of near duplicates cannot skew a task. The top-level index stores the bits common to each block and
routes each fingerprint only to candidate blocks, where the lower index levels complete the search.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bitwise_not,
    coalesce,
    col,
    expr,
    spark_partition_id,
    when,
)

from framewise.llm.arrays import to_list_array, run_starts
from framewise.llm.gray_index import RANK_SHIFTS, GrayIndex, gray_ranks
from framewise.llm.words import encode_utf8
from framewise.operators.components import connected_components
from framewise.operators.relational import ensure_min_partitions, null_safe_join
from framewise.session import core_count
from framewise.sources.scratch import stage

Batches = Iterator[pa.RecordBatch]

_SEED = 42
# The top-level index uses 20 bytes per block. Beyond this limit, the block size grows instead.
_MAX_BLOCKS = 1 << 20


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle. A text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return fingerprints(encode_utf8(text))


def _partition_into_blocks(nodes: DataFrame, n_blocks: int) -> DataFrame:
    ranked = nodes.withColumn("rank", col("fingerprint"))
    for shift in RANK_SHIFTS:
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    ranked = ranked.repartitionByRange(n_blocks, col("rank").bitwiseXOR(-(2**63)))
    return ranked.select(spark_partition_id().alias("block"), "fingerprint", "node")


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _route_to_blocks(
    batches: Batches, top: GrayIndex, blocks: np.ndarray, max_distance: int
) -> Batches:
    """Group fingerprints by each block that may contain a match, including their own block."""
    for batch in batches:
        source_blocks = batch["block"].to_numpy()
        for row, leaf in top.search(_to_uint64(batch["fingerprint"]), max_distance):
            source, target = source_blocks[row], blocks[leaf]
            # Compare each pair of blocks in one direction only, chosen by parity to balance load.
            should_route = (source == target) | (
                (source < target) == ((source + target) % 2 == 0)
            )
            routing_key = (2 * target + (source != target))[should_route]
            order = np.argsort(routing_key)
            row = row[should_route][order]
            routing_key = routing_key[order]
            starts = run_starts(routing_key)
            offsets = np.append(starts, len(row))
            yield pa.record_batch(
                {
                    "block": pa.array(routing_key[starts] // 2, pa.int32()),
                    "visiting": routing_key[starts] % 2 == 1,
                    "fingerprints": to_list_array(
                        batch["fingerprint"].take(row), offsets
                    ),
                    "nodes": to_list_array(batch["node"].take(row), offsets),
                }
            )


def _unpack_fingerprint_groups(
    batches: Batches,
) -> Iterator[tuple[tuple[int, bool], np.ndarray, np.ndarray]]:
    """Flatten sorted fingerprint groups, merging adjacent rows with the same (block, visiting)."""
    for batch in batches:
        is_cross_block = batch["visiting"].to_numpy(zero_copy_only=False)
        block = batch["block"].to_numpy()
        starts = run_starts(2 * block + is_cross_block)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            rows = batch.slice(start, length)
            arrays = (
                _to_uint64(rows["fingerprints"].flatten()),
                rows["nodes"].flatten().to_numpy(),
            )
            yield (block[start], is_cross_block[start]), *arrays


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to at most one outgoing edge per node, preserving connected components."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    is_child = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})


def _match_within_blocks(batches: Batches, max_distance: int) -> Batches:
    """Index each block's fingerprints, then probe with both local and cross-block fingerprints."""
    for (_, is_cross_block), groups in groupby(
        _unpack_fingerprint_groups(batches), key=lambda group: group[0]
    ):
        queries: Iterable = (group[1:] for group in groups)
        if not is_cross_block:
            fingerprints, nodes = map(np.concatenate, zip(*queries))
            order = np.argsort(gray_ranks(fingerprints))
            index = GrayIndex(fingerprints[order])
            indexed_nodes = nodes[order]
            queries = [(fingerprints[order], indexed_nodes)]
        for fingerprints, nodes in queries:
            for query, match in index.search(fingerprints, max_distance):
                yield _to_star_edges(nodes[query], indexed_nodes[match])


def _build_similarity_edges(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that transitively connect nodes within Hamming distance ``max_distance``."""
    common_bits = blocks.groupBy("block").agg(
        bit_and("fingerprint").alias("ones"),
        bit_and(bitwise_not("fingerprint")).alias("zeros"),
    )
    common_bits = common_bits.toArrow().sort_by("block")
    if not common_bits:
        return blocks.select("node", col("node").alias("other"))
    ones = _to_uint64(common_bits["ones"])
    top_index = GrayIndex(ones, ones | _to_uint64(common_bits["zeros"]))
    routed = blocks.mapInArrow(
        partial(
            _route_to_blocks,
            top=top_index,
            blocks=common_bits["block"].to_numpy(),
            max_distance=max_distance,
        ),
        "block int, visiting boolean, fingerprints array<long>, nodes array<long>",
    )
    routed = routed.repartitionById(len(common_bits), "block")
    routed = routed.sortWithinPartitions("block", "visiting")
    return routed.mapInArrow(
        partial(_match_within_blocks, max_distance=max_distance),
        "node long, other long",
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_size: int = 1 << 20
) -> DataFrame:
    """Add component_id, the smallest doc_id in each row's connected component.

    The input requires doc_id and fingerprint columns. Fingerprints are connected if their Hamming
    distance is at most ``max_distance``. Each task indexes about ``block_size`` distinct
    fingerprints at a time.
    """
    fingerprints = stage(fingerprints.select(col("doc_id").cast("long"), "fingerprint"))
    n_blocks = max(
        core_count(fingerprints.sparkSession), fingerprints.count() / block_size
    )
    nodes = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    blocks = stage(_partition_into_blocks(nodes, min(math.ceil(n_blocks), _MAX_BLOCKS)))
    components = blocks.join(
        connected_components(_build_similarity_edges(blocks, max_distance)),
        "node",
        "left",
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "node"))
    grouped = null_safe_join(fingerprints, components, ["fingerprint"], "left")
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return doc_id, `simhash` fingerprint and component_id for each (doc_id, text) row.

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows get
    the same result. Rows with a null doc_id are excluded from matching and get a null component_id.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    fingerprints = texts.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)
