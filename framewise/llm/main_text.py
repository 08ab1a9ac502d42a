"""Main text extraction from web pages by detecting boilerplate repeated within a host.

The token streams of a host's pages are concatenated, and a suffix array counts the distinct pages
containing each long substring. Blocks covered by repeated substrings are boilerplate, and unique
spans are main text. Markup resolves the cases that repetition cannot: a reader's comment is unique
but not part of the article, and an article is retained even if another page quotes or copies it.

Hosts too large for one task are sharded, with one suffix array per shard. Counts are summed per
host before blocks are classified, so shard size does not affect the result. Shards are staged
once, read without a shuffle, and counted one substring hash range at a time.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from framewise.llm.arrays import (
    to_list_array,
    range_coverage_mask,
    mix,
    run_starts,
    prefix_sums,
    sorted_distinct,
)
from framewise.llm.markup import Block, Page
from framewise.llm.words import chunk_slices, encode_utf8
from framewise.operators.relational import broadcast_if_small, ensure_min_partitions
from framewise.session import core_count
from framewise.sources.scratch import stage, stage_bucketed

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_PAGE_OVERHEAD_BYTES = 256
# Substring hashes take more space than the pages, so only one hash range is on disk at a time.
_HASH_RANGES = 3
# Each task writes one file per bucket of staged shards, so cap the number of buckets.
_SHARDS_PER_BUCKET, _MAX_BUCKETS_PER_CORE = 16, 16
# A page's tokens are stored as one value, delimited by a byte that never occurs in UTF-8.
_SEPARATOR = b"\xff"

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "host": pa.int64()}
_PARSED_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {"identity": pa.int64(), "tokens": pa.binary(), "blocks": pa.binary()}
)
_CLASSIFIED_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | {
        "text": pa.string(),
        "with_template": pa.string(),
        "repeated_share": pa.float64(),
    }
    | {"template_lead": pa.int64()}
)
_COUNTS_SCHEMA = "substrings array<long>, counts array<int>"
_RESULT_SCHEMA = pa.schema(
    map(_CLASSIFIED_SCHEMA.field, ("page_id", "url", "text", "repeated_share"))
)


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for detecting content repeated across a host's pages.

    A block is repeated if at least ``min_cover`` of its words are in substrings of ``min_tokens``
    or more tokens (including tags) that occur on two or more distinct pages. It is part of the site
    template if those substrings occur on at least ``template_share`` of the pages and on at least
    ``template_pages`` pages.
    """

    min_tokens: int = 6
    min_cover: float = 0.7
    template_share: float = 0.8
    template_pages: int = 5


def suffix_array(
    tokens: np.ndarray, depth: int, starts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` (all by default) by their first ``depth`` tokens.

    Returns the start positions in sorted order and an interval ID for each. An interval is a run
    of suffixes that share all ``depth`` tokens. A longer repeat is a chain of such intervals, so
    sorting deeper adds no coverage. Each pass refines the ranks by the tokens that fit in 63 bits.
    """
    starts = np.arange(len(tokens)) if starts is None else starts
    padded = np.append(tokens.astype(np.int64) + 1, np.zeros(depth, np.int64))
    token_bits = int(padded.max(initial=1)).bit_length()
    rank = np.zeros(len(starts), np.int64)
    for offsets in batched(range(depth), (63 - len(starts).bit_length()) // token_bits):
        keys = rank
        for offset in offsets:
            keys = keys << token_bits | padded[starts + offset]
        order = np.argsort(keys)
        intervals = np.cumsum(np.diff(keys[order], prepend=0) != 0)
        rank[order] = intervals
    return starts[order], intervals


def _candidate_blocks(blocks: list[Block]) -> list[Block]:
    """Return candidate main text blocks, limited to the article or main region if there is one."""
    blocks = [block for block in blocks if not block.is_furniture]
    prose = [block for block in blocks if not block.is_links]
    return (
        [b for b in blocks if b.in_article] or [b for b in prose if b.in_main] or prose
    )


def _count_words(block: Block) -> int:
    return block.stop - block.start


class _RepeatedTokenCoverage:
    """Tracks which of a host's tokens are in substrings found on at least ``min_pages`` pages."""

    def __init__(self, counts: np.ndarray, min_pages: float, rule: BoilerplateRule):
        starts = np.flatnonzero(counts >= min_pages)
        self._before = prefix_sums(
            range_coverage_mask(starts, starts + rule.min_tokens, len(counts))
        )
        self._min_cover = rule.min_cover

    def words(self, offset: int, block: Block) -> int:
        """Count the covered words in a block of the page that starts at ``offset``."""
        return self._before.item(offset + block.stop) - self._before.item(
            offset + block.start
        )

    def unique(self, offset: int, blocks: list[Block]) -> list[Block]:
        """Return the blocks whose coverage is below the repetition threshold."""
        return [
            b
            for b in blocks
            if self.words(offset, b) < self._min_cover * _count_words(b)
        ]


def _select_article_blocks(
    blocks: list[Block], unique_blocks: list[Block]
) -> list[Block]:
    """Return the unique blocks, plus any repeated blocks within the article body."""
    word_counts = Counter()
    for block in unique_blocks or blocks:
        word_counts[block.parent] += _count_words(block)
    main_parent, unique_blocks = max(
        word_counts, key=word_counts.get, default=None
    ), set(unique_blocks)
    return [
        b
        for b in blocks
        if b in unique_blocks or b.in_article or b.parent == main_parent
    ]


def _text(tokens: list[bytes], blocks: list[Block]) -> bytes:
    return b"\n\n".join(b" ".join(tokens[b.start : b.stop]) for b in blocks)


def _parse_pages(rows: pa.Table | pa.RecordBatch) -> pa.Table:
    """Parse each page's HTML into a content hash (identity), tokens and blocks.

    Pages with the same text share a hash, so duplicates do not mark each other as boilerplate.
    """
    content_hashes = []
    token_streams = []
    packed_blocks = []
    for html in rows["html"].to_pylist():
        page = Page(html.decode(errors="replace"))
        tokens = list(map(str.encode, page.tokens))
        content_hashes.append(
            xxhash.xxh3_64_intdigest(_text(tokens, _candidate_blocks(page.blocks)))
        )
        token_streams.append(_SEPARATOR.join(tokens))
        packed_blocks.append(
            np.fromiter(chain.from_iterable(page.blocks), "<i4").tobytes()
        )
    parsed = (
        np.array(content_hashes, np.uint64).view(np.int64),
        token_streams,
        packed_blocks,
    )
    return pa.table(
        [*(rows[name] for name in _PAGE_FIELDS), *parsed], schema=_PARSED_SCHEMA
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["html"]):
            yield from _parse_pages(batch[row_slice]).to_batches()


class _SubstringIndex:
    """An index of the ``depth``-token substrings in parsed pages, keyed by start position."""

    def __init__(self, pages: pa.Table, depth: int):
        token_streams = pages["tokens"].combine_chunks()
        has_tokens = pc.not_equal(token_streams, b"")
        tokens = pc.split_pattern(token_streams.filter(has_tokens), _SEPARATOR)
        encoded = tokens.flatten().dictionary_encode()
        sizes = tokens.value_lengths().to_numpy()
        self._tokens = encoded.indices.to_numpy()
        self._vocabulary = encoded.dictionary
        content_ids = pd.factorize(pages["identity"].filter(has_tokens).to_numpy())[0]
        self._pages = np.repeat(content_ids.astype(np.int32), sizes)
        self._depth = depth
        n_starts = np.maximum(sizes - depth + 1, 0)
        run_lengths = np.column_stack([n_starts, sizes - n_starts]).ravel()
        self.in_one_page = np.repeat(np.tile([True, False], len(sizes)), run_lengths)

    def hashes(self) -> np.ndarray:
        """Return the substring hash at each start position, consistent across shards.

        The hash is the sum of the token hashes, each multiplied by a random odd per-offset weight.
        """
        vocab = self._vocabulary.to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64
        ).take(self._tokens)
        weights = mix(np.arange(1, self._depth + 1, dtype=np.uint64)) | 1
        padded = np.append(token_hashes, np.zeros(self._depth, np.uint64))
        return (sliding_window_view(padded, self._depth)[:-1] @ weights).view(np.int64)

    def page_counts(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct page counts at ``starts``, and one start per distinct substring."""
        suffixes, intervals = suffix_array(self._tokens, self._depth, starts)
        substring_page_pairs = sorted_distinct(intervals << 32 | self._pages[suffixes])
        counts = np.zeros(len(self._tokens), np.int32)
        counts[suffixes] = np.bincount(substring_page_pairs >> 32)[intervals]
        return counts, suffixes[run_starts(intervals)]


def _classify_page_blocks(
    pages: pa.Table, counts: np.ndarray, n_distinct: int, rule: BoilerplateRule
) -> pa.Table:
    """Extract each page's text, given substring page counts and the host's distinct page count.

    with_template is the text with template blocks retained, or null if there are none.
    template_lead is the number of article words in the template minus the number outside it.
    """
    min_template_pages = max(rule.template_pages, rule.template_share * n_distinct)
    repeats = _RepeatedTokenCoverage(counts, 2, rule)
    template = _RepeatedTokenCoverage(counts, min_template_pages, rule)
    offset, texts, with_template, repeated_shares, template_margins = 0, [], [], [], []
    for stream, packed_blocks in zip(
        pages["tokens"].to_pylist(), pages["blocks"].to_pylist()
    ):
        tokens = stream.split(_SEPARATOR) if stream else []
        block_fields = np.frombuffer(packed_blocks, "<i4").reshape(
            -1, len(Block._fields)
        )
        blocks = list(map(Block._make, block_fields.tolist()))
        candidates = _candidate_blocks(blocks)
        non_template = template.unique(offset, candidates)

        def extract_text(subset: list[Block]) -> bytes:
            return _text(
                tokens, _select_article_blocks(subset, repeats.unique(offset, subset))
            )

        texts.append(extract_text(non_template))
        with_template.append(
            extract_text(candidates) if len(non_template) < len(candidates) else None
        )
        n_repeated = sum(repeats.words(offset, block) for block in blocks)
        repeated_shares.append(n_repeated / max(sum(map(_count_words, blocks)), 1))
        n_non_template, n_total = (
            sum(_count_words(b) for b in x if b.in_article)
            for x in (non_template, candidates)
        )
        template_margins.append(n_total - 2 * n_non_template)
        offset += len(tokens)
    columns = texts, with_template, repeated_shares, template_margins
    return pa.table(
        [*(pages[name] for name in _PAGE_FIELDS), *columns], schema=_CLASSIFIED_SCHEMA
    )


def _extract_host(rows: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Extract the main text from all pages of a host that fits in a single task."""
    pages = _parse_pages(rows)
    index = _SubstringIndex(pages, rule.min_tokens)
    counts, _ = index.page_counts(np.flatnonzero(index.in_one_page))
    classified = _classify_page_blocks(
        pages, counts, len(pages["identity"].unique()), rule
    )
    # If the template holds most article words, the pages are versions of one text, so retain it.
    text = classified["text"]
    if classified["template_lead"].to_numpy().sum() > 0:
        text = classified["with_template"].fill_null(text)
    return pa.table(
        [rows["page_id"], rows["url"], text, classified["repeated_share"]],
        schema=_RESULT_SCHEMA,
    )


def _pack_counts(
    key_col: str, keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> dict:
    """Pack hashes and counts into one row per key, which is far cheaper than one per substring."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    offsets = np.append(starts, len(keys))
    return {
        key_col: keys[order[starts]],
        "substrings": to_list_array(hashes[order], offsets),
        "counts": to_list_array(pa.array(counts[order], pa.int32()), offsets),
    }


def _unpack_counts(rows: pa.Table) -> list[np.ndarray]:
    return [
        rows[name].combine_chunks().flatten().to_numpy()
        for name in ("substrings", "counts")
    ]


def _count_shard_substrings(
    pages: pa.Table, hash_range: int, rule: BoilerplateRule
) -> pa.Table:
    """Count a shard's pages per substring in one hash range, bucketed by hash within the host."""
    index = _SubstringIndex(pages, rule.min_tokens)
    hashes = index.hashes()
    in_range = index.in_one_page & (hashes.view(np.uint64) % _HASH_RANGES == hash_range)
    counts, starts = index.page_counts(np.flatnonzero(in_range))
    hashes = hashes[starts]
    n_buckets = math.ceil(pages["n_shards"][0].as_py() / _HASH_RANGES)
    packed = _pack_counts(
        "bucket", hashes // _HASH_RANGES % n_buckets, hashes, counts[starts]
    )
    n_rows = len(packed["bucket"])
    shard_keys = {
        name: pa.repeat(pages[name][0], n_rows) for name in ("host", "family", "shard")
    }
    return pa.table(shard_keys | packed)


def _sum_bucket(rows: pa.Table) -> pa.Table:
    """Return, per shard, the host-wide page counts of its substrings found on multiple pages."""
    hashes, counts = _unpack_counts(rows)
    sizes = rows["counts"].combine_chunks().value_lengths().to_numpy()
    group_ids = np.repeat(pd.factorize(rows["family"].to_numpy())[0], sizes)
    substring_ids = pd.factorize(hashes)[0]
    is_first = ~pd.Index(substring_ids << 32 | group_ids).duplicated()
    totals = np.bincount(substring_ids[is_first], counts[is_first]).astype(np.int64)[
        substring_ids
    ]
    shard_ids = np.repeat(rows["shard"].to_numpy(), sizes)
    repeated = totals > 1
    return pa.table(
        _pack_counts("shard", shard_ids[repeated], hashes[repeated], totals[repeated])
    )


def _classify_shard_blocks(
    pages: pa.Table, totals: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    if not len(pages):
        return _CLASSIFIED_SCHEMA.empty_table()
    index, (repeated, n_pages) = _SubstringIndex(
        pages, rule.min_tokens
    ), _unpack_counts(totals)
    # Substrings missing from the totals occur on only one page.
    positions = pd.Index(repeated).get_indexer(index.hashes())
    counts = np.append(n_pages, 1)[positions] * index.in_one_page
    return _classify_page_blocks(pages, counts, pages["n_distinct"][0].as_py(), rule)


def _store_page_groups(pages: DataFrame, large_hosts: DataFrame) -> DataFrame:
    """Parse and stage large hosts' pages, grouped by content hash so that counts are additive."""
    pages = ensure_min_partitions(pages).join(large_hosts, "host", "left_semi")
    parsed = pages.mapInArrow(_parse_batches, from_arrow_schema(_PARSED_SCHEMA)).join(
        large_hosts, "host"
    )
    group_id = pmod("identity", "n_shards")
    parsed = parsed.withColumns(
        {"family": group_id, "shard": xxhash64("host", group_id)}
    )
    cores = core_count(pages.sparkSession)
    n_shards = large_hosts.agg(F.sum("n_shards")).first()[0]
    buckets_per_core = min(
        math.ceil(n_shards / _SHARDS_PER_BUCKET / cores), _MAX_BUCKETS_PER_CORE
    )
    return stage_bucketed(parsed, "shard", cores * buckets_per_core)


def _group_by_shard(staged_pages: DataFrame, shard_bytes: int) -> list[GroupedData]:
    """Group staged pages by shard, with a separate grouping for any that need repartitioning.

    Each page group (family) normally maps to one shard. If the duplicates of a single page exceed
    ``shard_bytes``, they form their own group, salted across as many shards as needed.
    """
    size = F.sum(length("tokens") + length("blocks") + _PAGE_OVERHEAD_BYTES)
    distinct_pages = staged_pages.groupBy("host", "identity").agg(
        ceil(size / shard_bytes).alias("n_parts")
    )
    distinct_pages = stage(distinct_pages)
    host_counts = stage(
        distinct_pages.groupBy("host").agg(count("*").alias("n_distinct"))
    )
    skewed_keys = broadcast_if_small(stage(distinct_pages.where("n_parts > 1")))
    pages = staged_pages.join(broadcast_if_small(host_counts), "host")
    if skewed_keys.isEmpty():
        return [pages.groupBy("shard")]
    salt = pmod(xxhash64("page_id", "url", "tokens"), "n_parts")
    salted = pages.join(skewed_keys, ["host", "identity"]).withColumns(
        {"family": col("identity"), "shard": xxhash64("host", "identity", salt)}
    )
    unsalted = pages.join(skewed_keys, ["host", "identity"], "left_anti")
    return [unsalted.groupBy("shard"), salted.groupBy("shard")]


def _host_substring_counts(
    shards: list[GroupedData], hash_range: int, rule: BoilerplateRule
) -> DataFrame:
    """Return, per shard, the host-wide page counts of its repeated substrings in one hash range."""

    def count_substrings(rows: pa.Table) -> pa.Table:
        return _count_shard_substrings(rows, hash_range, rule)

    schema = f"host long, family long, shard long, bucket long, {_COUNTS_SCHEMA}"
    counts = reduce(
        DataFrame.union,
        (grouped.applyInArrow(count_substrings, schema) for grouped in shards),
    )
    return counts.groupBy("host", "bucket").applyInArrow(
        _sum_bucket, f"shard long, {_COUNTS_SCHEMA}"
    )


def _extract_large_hosts(
    pages: DataFrame, large_hosts: DataFrame, rule: BoilerplateRule, shard_bytes: int
) -> DataFrame:
    """Run a sharded equivalent of `_extract_host`, so that no task holds an entire large host.

    To avoid staging the extracted text, pages are classified twice: first to decide whether to
    retain each host's template, then to produce the output.
    """

    def classify_shard(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
        return _classify_shard_blocks(rows, shard_totals, rule)

    shards = _group_by_shard(_store_page_groups(pages, large_hosts), shard_bytes)
    schema = from_arrow_schema(_CLASSIFIED_SCHEMA)
    range_counts = (
        stage(_host_substring_counts(shards, i, rule)) for i in range(_HASH_RANGES)
    )
    totals = reduce(DataFrame.union, range_counts).groupBy("shard")
    classified = (
        grouped.cogroup(totals).applyInArrow(classify_shard, schema)
        for grouped in shards
    )
    classified = reduce(DataFrame.union, classified)
    template_margins = classified.groupBy("host").agg(
        F.sum("template_lead").alias("host_lead")
    )
    keep_template_hosts = broadcast_if_small(
        stage(template_margins.where("host_lead > 0"))
    )
    text = coalesce(when(col("host_lead") > 0, col("with_template")), "text")
    return (
        classified.join(keep_template_hosts, "host", "left")
        .withColumn("text", text)
        .select(_RESULT_SCHEMA.names)
    )


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Extract each page's article, removing menus, notices, ads, comments, scripts and markup.

    ``pages`` requires page_id, url and html columns. Returns one row per input row with page_id,
    url, text and repeated_share, the fraction of the page's words repeated on other pages of its
    host. Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Each suffix array covers about ``shard_bytes`` of a host's pages, but
    page counts are always aggregated over the whole host.

    Pages with null html or no article yield empty text. Pages with a null or unparseable url are
    treated as a single host. IDs are passed through, so they may be null or duplicated.
    """
    host = xxhash64(lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)))
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        encode_utf8("html").alias("html"),
        host.alias("host"),
    )
    size = F.sum(length("html") + _PAGE_OVERHEAD_BYTES)
    n_shards = least(ceil(size / shard_bytes), count("*")).alias("n_shards")
    large_hosts = broadcast_if_small(
        stage(pages.groupBy("host").agg(n_shards).where("n_shards > 1"))
    )
    small_hosts = pages.join(large_hosts, "host", "left_anti").groupBy("host")
    result = small_hosts.applyInArrow(
        lambda rows: _extract_host(rows, rule), from_arrow_schema(_RESULT_SCHEMA)
    )
    if large_hosts.isEmpty():
        return result
    return result.union(_extract_large_hosts(pages, large_hosts, rule, shard_bytes))
