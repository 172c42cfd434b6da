"""WARC archives in which repeated payloads are revisit records.

Payload digests decide which records are copies. Only record headers are shuffled
to find, for each digest, the record with the smallest id; it stays a response
and the others become revisits that refer to it. The archives are written through
Spark's own writer, so a lost executor leaves no half-written file behind, and are
read back record by record in bounded memory.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.exact_dedup import first_copies
from tickstream.llm.tables import stored

#: Records per archive file at most; it bounds what a reading task holds compressed.
RECORDS_PER_FILE = 2000
#: Ends every record. The writer puts it between rows.
RECORD_END = "\r\n\r\n"

HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, target_uri string, refers_to_id string, "
    "payload_digest string, payload_bytes long, payload string"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    hexed = F.sha1(payload)
    # Ten hex digits are 40 bits, which eight base32 digits hold exactly.
    parts = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A record's URN, the same whenever a page is archived again."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit("")) ).cast("binary"))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def resolve(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide for each page (page_id, url, html) whether its record is a response or a revisit.

    Payloads below ``min_bytes`` are all responses. A null page counts as empty.
    Adds payload, payload_digest, payload_bytes, record_type and refers_to.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload.cast("binary")).alias("payload_digest"),
    )
    headers = stored(records.select("page_id", "payload_digest", "payload_bytes"), "warc-headers")
    first = first_copies(headers.where(F.col("payload_bytes") >= min_bytes), "page_id", "payload_digest")
    revisits = first.where(F.col("page_id") != F.col("keep_id")).select("page_id", F.col("keep_id").alias("refers_to"))
    return records.join(revisits.dropDuplicates(["page_id"]), "page_id", "left").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    )


def record_text(date: str) -> Column:
    """One WARC/1.1 record of a resolved page, without the record end."""
    line = "\r\n"
    revisit = F.col("record_type") == "revisit"
    http = F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}{line}")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20\x7F]", "")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.concat(F.lit("Page-Id: "), F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws(line, *fields), F.lit(line * 2), block)


def write_archives(resolved: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write resolved pages as gzipped WARC files into a new folder."""
    resolved.select(record_text(date).alias("value")).write.options(
        lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(folder)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of an uncompressed stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; a revisit's payload and its size are null.

    ``payloads=False`` leaves payloads out and returns their sizes only.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in HEADER_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for fields, block in parse_records(gzip.open(io.BytesIO(content))):
                    body = re.split(rb"\r\n\r\n", block, maxsplit=1)[1] if fields["warc-type"] == "response" else None
                    page = fields.get("page-id")
                    rows.append((
                        fields["warc-record-id"], fields["warc-type"], int(page) if page else None,
                        fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                        fields["warc-payload-digest"].removeprefix("sha1:"),
                        None if body is None else len(body), body.decode() if payloads and body is not None else None,
                    ))
                    held += len(block)
                    if held > 16 << 20:
                        yield _frame(rows, names)
                        rows, held = [], 0
                yield _frame(rows, names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(parse, HEADER_SCHEMA)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "payload_bytes": "Int64"})


def follow_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the page id and payload size of the response that it refers to."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes")
    )
    return records.join(responses, "refers_to_id", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "full_bytes")
    ).drop("full_bytes")
