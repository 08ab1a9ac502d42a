"""A content-addressed archive of WARC records (ISO 28500).

A record consists of headers, a payload and a trailing blank line. The archive stores the headers
byte for byte in one table and the deduplicated payloads in another, keyed by SHA-256. Joining on
this content address reconstructs the original records.
"""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    endswith,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from framewise.llm.words import encode_utf8
from framewise.operators.relational import with_group_aggregates
from framewise.sources.scratch import stage, store

BLANK_LINE = b"\r\n\r\n"

# The standard WARC profile for a revisit whose payload is identical to the referenced record's.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base32hex alphabet produced by conv, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_SCHEMA = "head binary, address binary, has_body boolean"
_PAYLOAD_SCHEMA = "address binary, payload binary"


def _address(payload: Column | str) -> Column:
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _extract_first_header(data: Column | str) -> Column:
    """Extract the text before the first blank line. The remaining bytes may be binary."""
    data = col(data) if isinstance(data, str) else data
    return substring_index(data.cast("string"), BLANK_LINE.decode(), 1)


def header_field(record: Column | str, name: str) -> Column:
    """Return the value of a record's WARC header field, or null if the field is missing."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(_extract_first_header(record), lit(pattern), 1), 0)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page_id from a record ID generated by `Archive.of_pages`."""
    return regexp_extract(record_id, r":page:(-?[0-9]+)>$", 1).try_cast("long")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialise a header with its trailing blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    text = concat_ws("\r\n", lit(first_line), *lines)
    return concat(text.cast("binary"), lit(BLANK_LINE))


def _sanitize_target_uri(url: str) -> Column:
    """Percent-encode tabs, line breaks and spaces in a URL to prevent header injection."""
    uri = coalesce(url, lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _build_page_headers(is_revisit: Column, captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for a page's record."""
    captured_at = captured_at.astimezone(UTC)

    def build_record_id(id_col: str) -> Column:
        fallback_id = concat(lit("unnumbered-"), md5(concat("uri", "sha1")))
        page_id = coalesce(col(id_col).cast("string"), fallback_id)
        return concat(
            lit(f"<urn:crawl:{captured_at:%Y%m%d%H%M%S}:page:"), page_id, lit(">")
        )

    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("n_bytes"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _SAME_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("response_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header)


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored as a header table and a deduplicated payload table.

    ``heads`` has one row per record: head (the raw headers), address (the payload's SHA-256) and
    has_body, which is false if the record only references the payload. ``payloads`` has address and
    payload columns.
    """

    heads: DataFrame
    payloads: DataFrame

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> "Archive":
        """Create one record per (page_id, url, html) row, dated ``captured_at`` (default: now).

        The payload is the UTF-8 encoded html. Among pages with identical payloads of at least
        ``min_revisit_bytes``, the largest page_id becomes the response record and the others
        become revisit records that reference it.

        Null html becomes an empty payload and a null url becomes 'about:blank'. Duplicate rows
        produce identical records. A row with a null page_id is always a response and is never
        referenced.
        """
        pages = pages.select(
            "page_id",
            _sanitize_target_uri("url").alias("uri"),
            encode_utf8("html").alias("payload"),
        )
        pages = pages.withColumn("address", _address("payload"))
        metadata = pages.withColumns(
            {"sha1": base32_sha1("payload"), "n_bytes": length("payload")}
        )
        metadata = stage(metadata.drop("payload"))
        metadata = with_group_aggregates(
            metadata, ["address"], F.max("page_id").alias("response_id")
        )
        is_revisit = expr(
            f"(page_id < response_id AND n_bytes >= {min_revisit_bytes:d}) IS TRUE"
        )
        header = _build_page_headers(is_revisit, captured_at or datetime.now(UTC))
        headers = metadata.select(
            header.alias("head"), "address", (~is_revisit).alias("has_body")
        )
        return cls(headers, pages.select("address", "payload").distinct())

    @classmethod
    def of_records(cls, records: DataFrame) -> "Archive":
        """Split the binary ``record`` column into WARC headers and payloads, skipping nulls.

        The head column includes the HTTP header, if present, so that captures of the same page at
        different times share a payload.
        """
        record = col("record")
        separator_length = len(BLANK_LINE)
        records = records.select(
            record, (length(record) - separator_length).alias("end")
        ).dropna()
        block_start = octet_length(_extract_first_header(record)) + separator_length
        http_header = _extract_first_header(
            substring(record, block_start + 1, length(record))
        )
        is_http = lower(header_field(record, "Content-Type")).startswith(
            "application/http"
        )
        header_end = block_start + when(
            is_http, octet_length(http_header) + separator_length
        ).otherwise(0)
        header_end = when(endswith(record, lit(BLANK_LINE)), least(header_end, "end"))
        header_end = header_end.otherwise(
            raise_error("A WARC record lacks its closing blank line")
        )
        parsed = records.withColumn("cut", header_end).selectExpr(
            "substring(record, 1, cut) AS head",
            "substring(record, cut + 1, end - cut) AS payload",
        )
        parsed = parsed.withColumn("address", _address("payload"))
        headers = parsed.select("head", "address", lit(True).alias("has_body"))
        return cls(headers, parsed.select("address", "payload").distinct())

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Archive":
        """Read an archive saved by `write`."""
        headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/heads")
        return cls(
            headers, spark.read.schema(_PAYLOAD_SCHEMA).parquet(f"{path}/payloads")
        )

    def write(self, path: str) -> None:
        """Write the archive to a new directory.

        Headers are written last so they never reference a missing payload. Payloads are
        deduplicated by content rather than digest, so a hash collision is detected here and
        raises an error.
        """
        stored = store(self.payloads, f"{path}/payloads")
        if not stored.groupBy("address").count().filter("count > 1").isEmpty():
            raise ValueError(f"Different payloads in {path} have the same address")
        store(self.heads, f"{path}/heads")

    def records(self) -> DataFrame:
        """Return each original record alongside its full payload, which revisit records omit.

        Each payload is verified against its SHA-256. A corrupt or missing payload raises an error.
        """

        def raise_payload_error(reason: str) -> Column:
            return raise_error(concat(lit(f"{reason} payload: "), F.hex("address")))

        verified_payload = when(_address("payload") == col("address"), col("payload"))
        payloads = self.payloads.withColumn(
            "payload", verified_payload.otherwise(raise_payload_error("Damaged"))
        )
        joined = self.heads.join(payloads, "address", "left")
        joined = joined.withColumn(
            "payload", coalesce("payload", raise_payload_error("Missing"))
        )
        body = when(col("has_body"), col("payload")).otherwise(lit(b""))
        return joined.select(
            concat("head", body, lit(BLANK_LINE)).alias("record"), "payload"
        )
