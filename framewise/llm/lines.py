"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Exact duplicates are removed first. Each distinct line gets a MinHash signature over its character
shingles, and LSH banding assigns likely matches to the same buckets. Candidate pairs are verified
by exact Jaccard similarity, then grouped into connected components with a distributed union-find.

A distinct line is keyed by ``place``: the doc_id and line_no of its first occurrence.
"""

import math
import random
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from framewise.functions.vectors import let
from framewise.operators.components import connected_components
from framewise.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    null_safe_join,
    with_computed_columns,
    with_group_aggregates,
)
from framewise.session import setting
from framewise.sources.scratch import Stage, stage, staging_area

# Lines are shingled as UTF-32 because a fixed-width encoding can be indexed without a scan.
_CHAR_BYTES = 4
# Shingles per aggregation row (a strip), batched to amortise per-row overhead. Must be a power of
# two so that offsets within a strip can use bitwise OR, which needs no overflow check.
_STRIP_SIZE = 8
# Number of hash bits used to rank a shingle within its bin.
_RANK_BITS = 40
# Approximate cost of comparing a line with one more leader, measured in bitmap comparisons.
_PAIRS_PER_LINE = 512
# Number of lines from a bucket that one task compares with the rest of that bucket.
_LINES_PER_SALT = 128
# Number of 64-bit words in a line's shingle bitmap. Must be a power of two.
_BITMAP_WORDS = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and MinHash LSH parameters for line matching.

    Lines with similarity s share a bucket with a probability of about 1 - (1 - s^rows)^bands. With
    the defaults, that is 99% at the threshold and 99.99% at 0.9. Increase ``rows`` to reduce false
    positive candidates on a larger corpus, and increase ``bands`` to restore recall.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    @property
    def shingle_bytes(self) -> int:
        return self.shingle_chars * _CHAR_BYTES


def _trim_line(line: Column) -> Column:
    """Trim a line only if either end may be whitespace, since Spark's trim scans the whole line."""
    first_byte, last_byte = (substring(line.cast("binary"), pos, 1) for pos in (1, -1))
    trimmed = btrim(line, lit(string.whitespace))
    return when(least(first_byte, last_byte) > b" ", line).otherwise(trimmed)


def _encode_utf32(line: Column | str) -> Column:
    return encode(make_valid_utf8(line), "UTF-32")


def _last_shingle_start(chars: Column | str, config: LineMatchConfig) -> Column:
    """Return the last shingle's byte position. A line shorter than a shingle yields one shingle."""
    return greatest(lit(1), length(chars) - (config.shingle_bytes - 1))


def _shingle(chars: Column | str, start: Column, config: LineMatchConfig) -> Column:
    return substring(chars, start, lit(config.shingle_bytes))


def _starts(chars: Column | str, config: LineMatchConfig, step: int = 1) -> Column:
    return sequence(lit(1), _last_shingle_start(chars, config), lit(step * _CHAR_BYTES))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's first occurrence, with a 128-bit digest in two columns."""
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = with_computed_columns(lines, line=_trim_line(col("line"))).filter(
        col("line") != ""
    )
    digest = [xxhash64(lit(seed), "line").alias(f"digest_{seed}") for seed in (0, 1)]
    distinct = lines.groupBy(*digest).agg(F.min(struct(*lines.columns)).alias("first"))
    return distinct.select("digest_0", "digest_1", "first.*")


def _shingle_hashes(line_col: str, config: LineMatchConfig) -> Column:
    """Return an array with the 64-bit hash of each shingle in a line."""

    def hash_shingles(chars: Column) -> Column:
        starts = _starts(chars, config)
        return transform(starts, lambda start: xxhash64(_shingle(chars, start, config)))

    # Bind the binary column with let; otherwise the lambda would copy it for every element.
    return let(_encode_utf32(line_col), hash_shingles)


def _bin_occupancy_mask(bin_exprs: Iterable[str]) -> Column:
    """Build a bitmask of a strip's occupied bins (modulo 64) from SQL bin index expressions."""
    return expr(" | ".join(f"shiftleft(1L, int({bin_expr}))" for bin_expr in bin_exprs))


def _aggregate_if_occupied(agg_expr: str, bin_idx: int) -> Column:
    """Aggregate a bin over only the strips that occupy it, since most do not."""
    return expr(f"{agg_expr} FILTER (WHERE occupied & shiftleft(1L, {bin_idx}) != 0)")


def _minhash_signatures(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each distinct line's doc_id, line_no and MinHash signature, which may contain nulls.

    Uses one permutation hashing (Li et al., 2012): each shingle is hashed once, the hashes are
    split into equal-width bins, and each bin yields its minimum, or null if empty. The input is
    already partitioned by digest, so no shuffle is needed.
    """
    keys = lines.drop("line").columns
    encoded = lines.select(
        *keys, coalesce(_encode_utf32("line"), lit(b"")).alias("chars")
    )
    encoded = with_computed_columns(encoded, last=_last_shingle_start("chars", config))
    strips = encoded.withColumn("start", explode(_starts("chars", config, _STRIP_SIZE)))
    starts = (
        least(col("start").bitwiseOR(i * _CHAR_BYTES), "last")
        for i in range(_STRIP_SIZE)
    )
    shingles = {
        f"shingle_{i}": _shingle("chars", start, config)
        for i, start in enumerate(starts)
    }
    ranks = (shiftrightunsigned(xxhash64(name), 64 - _RANK_BITS) for name in shingles)
    # A double represents the product exactly and avoids Spark's expensive overflow check.
    scaled = ((rank * float(config.n_hashes)).cast("long") for rank in ranks)
    # Mark the hashes non-nullable, or Spark passes a null flag for each to every bin's aggregate.
    hashes = {f"hash_{i}": coalesce(value, lit(0)) for i, value in enumerate(scaled)}
    for columns in (shingles, hashes):
        # explode starts a new method in Spark's codegen, and the JVM compiles short methods best.
        strips = strips.withColumns(columns).select(
            *keys, *columns, explode(array(lit(0)))
        )
    occupancy_mask = _bin_occupancy_mask(
        f"shiftright({name}, {_RANK_BITS})" for name in hashes
    )

    def aggregate_bin_min(bin_idx: int) -> Column:
        # XOR clears the bin index bits, so this bin's hashes sort below all others.
        ranks = ", ".join(f"{name} ^ {bin_idx << _RANK_BITS}L" for name in hashes)
        return _aggregate_if_occupied(
            f"min(least({1 << _RANK_BITS}L, {ranks}))", bin_idx
        )

    signature = array(*map(aggregate_bin_min, range(config.n_hashes))).alias(
        "signature"
    )
    signatures = (
        strips.withColumn("occupied", occupancy_mask).groupBy(*keys).agg(signature)
    )
    return signatures.select("doc_id", "line_no", "signature")


def _probe_order(bin_idx: int, n_bins: int) -> list[int]:
    """Return ``bin_idx``, then the other bins in a per-bin random order shared by all lines."""
    rng = random.Random(bin_idx)
    return sorted(range(n_bins), key=lambda i: (i != bin_idx, rng.random()))


def _with_lsh_buckets(signatures: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Replace the signature with one LSH bucket column per band.

    Uses optimal densification (Shrivastava, 2017): an empty bin takes the value of the first
    non-empty bin in its probe order. If adjacent bins probed in the same order, one shingle of a
    short line could end up in every band, and a line without that shingle would share no bucket.
    """
    bins = range(config.n_hashes)
    probe_orders = ", ".join(
        f"array({', '.join(map(str, _probe_order(i, config.n_hashes)))})" for i in bins
    )
    probe_exprs = ", ".join(f"get(signature, get(probes, {step}))" for step in bins)
    densified = expr(
        f"transform(array({probe_orders}), probes -> coalesce({probe_exprs}))"
    )
    # Values are never negative, so searching for -1 returns null only if the array has a null.
    has_empty_bins = array_contains("signature", -1).isNull()
    densified = when(has_empty_bins, densified).otherwise(col("signature"))
    band_hashes = (
        xxhash64(lit(band), *(get("filled", i) for i in bins[band :: config.bands]))
        for band in range(config.bands)
    )
    buckets = (
        bucket.alias(f"bucket_{band}") for band, bucket in enumerate(band_hashes)
    )
    return signatures.withColumn("filled", densified).select(
        "doc_id", "line_no", *buckets
    )


def _find_candidate_lines(
    docs: DataFrame, lines: DataFrame, stage_temp: Stage
) -> DataFrame:
    """Return the place, text, shared buckets and label of each line that shares an LSH bucket.

    The label ranks a line by the total size of its buckets, which is highest at the centre of a
    near-duplicate cluster. A line later inherits the higher label of a verified match.
    """
    bucket_cols = lines.drop("doc_id", "line_no").columns
    members = lines.unpivot(["doc_id", "line_no"], bucket_cols, "band", "bucket").drop(
        "band"
    )
    shared_buckets = stage_temp(members.groupBy("bucket").count().filter("count > 1"))
    candidates_by_doc = stage_temp(
        members.join(broadcast_if_small(shared_buckets), "bucket")
        .repartition("doc_id")
        .groupBy("doc_id", "line_no")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .groupBy("doc_id")
        .agg(collect_list(struct("line_no", "company", "buckets")).alias("wanted"))
    )

    def build_candidate(line: Column) -> Column:
        line_key = struct("doc_id", line["line_no"].alias("line_no")).alias("place")
        label = struct(line["company"].alias("company"), line_key).alias("label")
        text = _trim_line(get("text", line["line_no"])).alias("line")
        return struct(line_key, text, line["buckets"].alias("buckets"), label)

    if candidates_by_doc.count() <= MAX_BROADCAST_ROWS:
        docs = docs.join(
            broadcast(candidates_by_doc.select("doc_id")), "doc_id", "left_semi"
        )
    candidate_docs = docs.join(candidates_by_doc, "doc_id").dropDuplicates(["doc_id"])
    candidate_docs = with_computed_columns(candidate_docs, text=split("text", "\n"))
    return stage_temp(
        candidate_docs.select(inline(transform("wanted", build_candidate)))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the distinct rows whose ``place`` and ``other`` lines meet the Jaccard threshold."""
    joined = pairs.distinct().join(texts.toDF("other", "b"), "other")
    joined = joined.join(texts.toDF("place", "a"), "place")
    joined = with_computed_columns(
        joined, a=_shingle_hashes("a", config), b=_shingle_hashes("b", config)
    )
    joined = with_computed_columns(joined, n_either=size(array_union("a", "b")))
    # The union size bounds the overlap, so most dissimilar pairs skip computing the intersection.
    max_overlap = size("a") + size("b") - col("n_either")
    overlap = size(array_intersect("a", "b"))
    may_match, is_match = (
        n / col("n_either") >= config.threshold for n in (max_overlap, overlap)
    )
    return joined.filter(may_match & is_match).select(*pairs.columns)


def _propagate_leader_labels(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate leader labels to matches, drop the leaders and keep buckets with multiple labels.

    Adds the bucket's most common label (majority) and its count of other lines (n_minority).
    """
    new_labels = edges.groupBy("place").agg(F.max("other_label").alias("taken"))
    remaining = members.filter("place != other").join(
        new_labels.hint("shuffle_hash"), "place", "left"
    )
    remaining = remaining.select(
        "bucket", "place", greatest("label", "taken").alias("label")
    )
    bucket_stats = remaining.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.max(struct("count", "label"))["label"].alias("majority"),
        (F.sum("count") - F.max("count")).alias("n_minority"),
    )
    return null_safe_join(remaining, bucket_stats.filter("n_minority > 0"), ["bucket"])


def _shingle_bitmaps(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Replace each line with its distinct shingle count and an XOR bitmap of those shingles."""
    keys = [*lines.drop("line").columns, "size"]
    # Spark skips codegen for an entire expression containing a lambda, so deduplicate separately.
    shingle_sets = with_computed_columns(
        lines, shingles=_shingle_hashes("line", config)
    )
    shingle_sets = with_computed_columns(
        shingle_sets, shingles=array_distinct("shingles")
    )
    starts = f"explode(sequence(0, size(shingles) - 1, {_STRIP_SIZE})) AS at"
    strips = shingle_sets.selectExpr("*", "size(shingles) AS size", starts)
    # Precompute each shingle's word index and bitmask, or every word's aggregate would repeat it.
    # Offsets past the last shingle get a zero mask.
    offsets, columns = range(_STRIP_SIZE), {}
    for i in offsets:
        bit = f"int(get(shingles, at | {i}) & {64 * _BITMAP_WORDS - 1})"
        columns[f"word_{i}"] = expr(f"coalesce(shiftright({bit}, 6), 0)")
        columns[f"flip_{i}"] = expr(f"coalesce(shiftleft(1L, {bit}), 0L)")

    def aggregate_word(word_idx: int) -> Column:
        masks = (f"if(word_{i} = {word_idx}, flip_{i}, 0L)" for i in offsets)
        word = _aggregate_if_occupied(f"bit_xor({' ^ '.join(masks)})", word_idx)
        return coalesce(word, lit(0)).alias(f"w{word_idx}")

    occupancy_mask = _bin_occupancy_mask(f"word_{i}" for i in offsets)
    strips = strips.withColumns(columns).withColumn("occupied", occupancy_mask)
    return strips.groupBy(*keys).agg(*map(aggregate_word, range(_BITMAP_WORDS)))


def _remaining_pairs(
    unresolved: DataFrame, bitmaps: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return line pairs that share a bucket, have different labels and pass the bitmap filter.

    Each differing bit implies a shingle found in only one line, so the filter has no false
    negatives (Sandes et al., 2020). Pairs that merely share a long passage are pruned, and the
    rest are emitted only for their first shared bucket.
    """
    # Bitmaps contain no nulls. Marking them non-nullable avoids a null check per word per pair.
    members = unresolved.join(bitmaps.fillna(0), "place")
    members = members.withColumn("in_majority", expr("label <=> majority"))
    n_salts = ceil(col("n_minority") / _LINES_PER_SALT)
    left = members.filter("NOT in_majority").withColumn(
        "salt", pmod(F.hash("place"), n_salts)
    )
    right = members.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    hamming_terms = [f"bit_count(a.w{i} ^ b.w{i})" for i in range(_BITMAP_WORDS)]
    max_distance = (1 - config.threshold) / (1 + config.threshold) * expr(
        "a.size + b.size"
    ) + 1e-6
    is_similar_size = expr("abs(a.size - b.size)") <= max_distance
    # Short-circuit if the first half of the bitmap already exceeds the maximum Hamming distance.
    is_prefix_close, is_close = (
        expr(" + ".join(["0D", *hamming_terms[:n_words]])) <= max_distance
        for n_words in (_BITMAP_WORDS // 2, _BITMAP_WORDS)
    )
    is_ordered = expr("b.in_majority OR b.label < a.label")
    is_first_bucket = expr("bucket = array_min(array_intersect(a.buckets, b.buckets))")
    return (
        left.alias("a")
        .join(right.alias("b"), ["bucket", "salt"])
        .filter(
            is_similar_size & is_ordered & is_prefix_close & is_close & is_first_bucket
        )
        .selectExpr("a.place", "b.place AS other")
    )


def _build_similarity_edges(
    candidates: DataFrame, config: LineMatchConfig, stage_temp: Stage
) -> DataFrame:
    """Build edges with the same connected components as an all-pairs comparison in each bucket.

    Lines are compared with their bucket's leader, which resolves a near-duplicate cluster in
    linear time. Only lines that still have different labels need further comparison.
    """
    texts = candidates.select("place", "line")
    members = candidates.select(explode("buckets").alias("bucket"), "place", "label")
    edges = []
    is_eligible = lit(True)
    prev_n_pairs = math.inf
    while True:
        leader = F.max(when(is_eligible, struct("label", "place")))
        leader = leader["place"].alias("other"), leader["label"].alias("other_label")
        with_leaders = stage_temp(with_group_aggregates(members, ["bucket"], *leader))
        pairs = with_leaders.filter("label != other_label").select(
            "place", "other", "other_label"
        )
        edges.append(stage_temp(_verify_pairs(pairs, texts, config)))
        members = stage_temp(_propagate_leader_labels(with_leaders, edges[-1]))
        is_eligible = expr("label != majority")
        n_lines, n_pairs = members.agg(count("*"), F.sum("n_minority")).first()
        if (
            n_lines == 0
            or n_pairs <= _PAIRS_PER_LINE * n_lines
            or n_pairs > prev_n_pairs / 2
        ):
            break
        prev_n_pairs = n_pairs
    if n_lines:
        lines = members.groupBy("place").agg(collect_list("bucket").alias("buckets"))
        bitmaps = stage_temp(_shingle_bitmaps(texts.join(lines, "place"), config))
        edges.append(
            _verify_pairs(_remaining_pairs(members, bitmaps, config), texts, config)
        )
    return reduce(DataFrame.union, (df.select("place", "other") for df in edges))


def _retained_line_numbers(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return, per doc_id, the numbers of the lines that come first in their connected component."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    spark = docs.sparkSession
    # The staged hashes and lines are mostly unique, so Parquet dictionary encoding is wasted work.
    with staging_area(spark) as stage_temp, setting(
        spark, "parquet.enable.dictionary", False
    ):
        lines = stage_temp(
            _with_lsh_buckets(
                _minhash_signatures(_distinct_lines(docs), config), config
            )
        )
        edges = _build_similarity_edges(
            _find_candidate_lines(docs, lines, stage_temp), config, stage_temp
        )
        duplicates = connected_components(edges).selectExpr(
            "node.doc_id", "node.line_no AS later"
        )
        line_numbers = lines.select("doc_id", "line_no").unionByName(
            duplicates, allowMissingColumns=True
        )
        retained = array_except(collect_list("line_no"), collect_list("later"))
        return stage(
            line_numbers.repartition("doc_id")
            .groupBy("doc_id")
            .agg(retained.alias("kept"))
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first in each group of transitively matching lines.

    ``docs`` requires doc_id and text columns. Lines are split on line feeds, trimmed for comparison
    and ordered by doc_id and position. Returns one row per input row with ``document``, a struct of
    all input columns with the deduplicated text, and the counts n_lines and n_removed.

    Blank lines are always retained and are not counted. Null text stays null. Duplicate rows get
    the same result, and rows with a null doc_id are excluded from matching and returned unchanged.
    """
    df = docs.select("doc_id", struct("*").alias("document"))
    # Line numbers are far smaller than texts, so build a hash join on them to avoid sorting texts.
    df = df.join(
        _retained_line_numbers(docs, config).hint("shuffle_hash"), "doc_id", "left"
    )
    df = with_computed_columns(
        df, lines=split("document.text", "\n"), kept=coalesce("kept", array())
    )
    blank_indices = transform("lines", lambda line, i: when(_trim_line(line) == "", i))
    df = with_computed_columns(df, blank=array_compact(blank_indices))

    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0))
    n_removed = when(col("doc_id").isNotNull(), n_lines - size("kept")).otherwise(0)
    retained_indices = sort_array(array_union("kept", "blank"))
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    text = when(n_removed > 0, deduped_text).otherwise(col("document.text"))
    return df.select(
        col("document").withField("text", text).alias("document"),
        n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
    )
