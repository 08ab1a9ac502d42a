"""Vectorized parsing of report lines into typed columns, avoiding a regex match per cell."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, size, transform, when

from framewise.functions import delimited
from framewise.functions.delimited import DELIMITER, NUMBER
from framewise.schema import LINE_COLUMNS, METRICS, NAME_COLUMNS, REPORT_KEYS
from framewise.sources.file_tree import Batches

# Approximate number of lines a task processes at a time, sized to fit in the CPU cache.
_CHUNK_LINES = 16_384
_REPORT_LEVEL_COLUMNS = (
    "file_path",
    *REPORT_KEYS,
    "missing_columns",
    "header_problem",
    "block_start",
)


class _LineFields:
    """Positional access to line fields. Lines with quotes must also be passed pre-split, in order."""

    def __init__(self, lines: pa.Array, quoted_fields: pa.ListArray):
        plain_fields = pc.split_pattern(lines, DELIMITER)
        if not len(quoted_fields):
            # Spark sends empty list arrays without the offsets buffer that flatten() reads.
            quoted_fields = pa.array([], plain_fields.type)
        self._values = pa.concat_arrays(
            [plain_fields.flatten(), quoted_fields.flatten()]
        )
        counts = np.concatenate(
            [fields.value_lengths() for fields in (plain_fields, quoted_fields)]
        )
        indices = np.arange(len(lines))
        indices[np.asarray(pc.match_substring_regex(lines, '"'))] = np.arange(
            len(lines), len(counts)
        )
        self._starts = (np.cumsum(counts) - counts)[indices]
        self.counts = counts[indices]

    def at(self, positions: np.ndarray) -> pa.Array:
        """Return each line's field at its 0-based position, or null if empty or out of range."""
        is_out_of_range = (positions < 0) | (positions >= self.counts)
        cells = self._values.take(
            pa.array(self._starts + positions, mask=is_out_of_range)
        )
        return pc.if_else(pc.equal(cells, ""), None, cells)


def _numbers(cells: pa.Array) -> pa.Array:
    """Cast cells to double, or null if not numeric. Each distinct value is parsed only once."""
    encoded = cells.dictionary_encode()
    is_number = pc.match_substring_regex(encoded.dictionary, rf"\A(?:{NUMBER})\z")
    return (
        pc.if_else(is_number, encoded.dictionary, None)
        .cast(pa.float64())
        .take(encoded.indices)
    )


def _parse_chunk(reports: pa.RecordBatch) -> pa.RecordBatch:
    line_counts = reports["lines"].value_lengths().to_numpy()
    text = reports["lines"].flatten()
    report_idx = np.repeat(np.arange(len(reports)), line_counts)
    line_no = (
        np.arange(len(report_idx)) - (np.cumsum(line_counts) - line_counts)[report_idx]
    )
    report_columns = {
        name: reports[name].take(report_idx) for name in _REPORT_LEVEL_COLUMNS
    }
    fields = _LineFields(text.fill_null(""), reports["quoted"].flatten())
    cells = {
        name: fields.at(reports[f"{name}_at"].to_numpy()[report_idx])
        for name in LINE_COLUMNS
    }
    numbers = {name: _numbers(cells[name]) for name in METRICS}

    has_bad_number = np.any(
        [pc.xor(cells[m].is_null(), numbers[m].is_null()) for m in METRICS], 0
    )
    problem_masks = (
        fields.counts != reports["width"].to_numpy()[report_idx],
        (line_no > 0) & has_bad_number,
    )
    problem_codes = pa.array([None, "field_count", "bad_number"], text.type)
    problem = pc.coalesce(
        report_columns["header_problem"],
        problem_codes.take(np.select(problem_masks, [1, 2])),
    )
    is_valid = pc.and_(line_no > 0, problem.is_null())
    return pa.record_batch(
        report_columns
        | {"line_no": line_no.astype(np.int32), "problem": problem}
        | {"text": text.take(pc.if_else(problem.is_null(), None, np.arange(len(text))))}
        | {name: cells[name] for name in NAME_COLUMNS}
        | {name: pc.if_else(is_valid, numbers[name], None) for name in METRICS}
    )


def _parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["lines"].value_lengths()) // _CHUNK_LINES
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield _parse_chunk(batch[start:stop])


def parse_typed_lines(reports: DataFrame) -> DataFrame:
    """Parse reports with resolved column positions into one row per line, or one row if empty."""
    lines = when(size("lines") > 0, col("lines")).otherwise(array(lit(None)))
    quoted_lines = F.filter("lines", lambda line: line.contains('"'))
    column_ddls = (
        reports.select(*_REPORT_LEVEL_COLUMNS).schema.toNullable().toDDL(),
        "line_no int, problem string, text string",
        *(
            f"{name} {'string' if name in NAME_COLUMNS else 'double'}"
            for name in LINE_COLUMNS
        ),
    )
    return reports.select(
        *_REPORT_LEVEL_COLUMNS,
        *(
            coalesce(n, lit(-1)).alias(n)
            for n in ("width", *map("{}_at".format, LINE_COLUMNS))
        ),
        lines.alias("lines"),
        transform(quoted_lines, delimited.split_fields).alias("quoted"),
    ).mapInArrow(_parse_batches, ", ".join(column_ddls))
