"""Web archives in the WARC format: writing with revisit records, and reading by record chains.

Archives are plain (uncompressed) WARC files. A record's header says how long
its payload is, and so where the next record must begin. A reader first lists
every place that looks like a record start, with its successor; pointer jumping
from the start of the file then keeps the places on the chain. What only looks
like a record inside a payload is on no chain from the start and drops out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.sizes import broadcast_if_small

CRLF = "\r\n"
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 28
# Pages are written in groups of similar length, so that a number of records bounds an archive's bytes.
PAGE_BYTES = (1 << 16, 1 << 20, 1 << 24, 1 << 31)
LONGEST_HEADER = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "archive string, offset bigint, fields map<string,string>, payload binary"
_START = re.compile(rb"WARC/1\.[01]\r\n")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def with_revisits(pages: DataFrame, page_id: str = "page_id", payload: str = "html") -> DataFrame:
    """Add payload_bytes, payload_digest and refers_to.

    Of pages with equal payloads of at least 100 bytes, refers_to names the one
    with the smallest id on all others, and is null elsewhere. A null payload
    counts as an empty one. Rows that repeat the smallest id are all originals.
    """
    bytes_ = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    known = pages.withColumns({"payload_bytes": F.octet_length(bytes_).cast("bigint"), "payload_digest": F.sha2(bytes_, 256)})
    repeated = (
        known.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min(page_id).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.col("original") != F.col(page_id), F.col("original")).alias("refers_to")
    return known.join(broadcast_if_small(repeated), "payload_digest", "left").select(*known.columns, refers)


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page to archives at a new path: a response, or a revisit of an equal earlier one.

    Line breaks in a url become spaces; a page without a url has no target field.
    The payloads of an archive take at most 256 MB, unless it holds a single longer page.
    """
    refers, size = F.col("refers_to"), F.col("payload_bytes")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    target = F.regexp_replace(F.col(url), r"[\r\n]+", " ")
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(refers.isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", _record_id(F.col(page_id))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", target),
        F.lit("Content-Type: text/html"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(refers.isNotNull(), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        line("WARC-Refers-To", _record_id(refers)),
        line("Content-Length", F.when(refers.isNull(), F.col("payload_bytes")).otherwise(0).cast("string")),
    )
    body = F.when(refers.isNull(), F.coalesce(F.col(payload), F.lit(""))).otherwise("")
    known = with_revisits(pages, page_id, payload)
    longest = pages.agg(F.max(F.octet_length(payload))).first()[0] or 0
    shorter, mode = -1, "error"
    for most in PAGE_BYTES:
        records = known.where((size > shorter) & (size <= most)).select(F.concat(header, F.lit(2 * CRLF), body))
        # Every record ends with two line ends, which the text writer puts behind each row.
        out = records.write.mode(mode).option("lineSep", 2 * CRLF)
        out.option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // most)).text(path)
        if longest <= most:
            break
        shorter, mode = most, "append"


def record_chain(data: bytes) -> list[tuple[int, int, int]]:
    """(start, payload start, payload end) of each record reached from the start of an archive.

    Raises ValueError if the chain of records does not end with the archive.
    """
    found = []
    for match in _START.finditer(data):
        header_end = data.find(b"\r\n\r\n", match.end() - 2, match.end() + LONGEST_HEADER)
        length = re.search(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?=\r\n)", data[match.end() - 2 : header_end + 2], re.I)
        if header_end >= 0 and length:
            end = header_end + 4 + int(length[1])
            if data[end : end + 4] == b"\r\n\r\n":
                found.append((match.start(), header_end + 4, end))
    if not data:
        return []
    start = np.array([f[0] for f in found] + [len(data)], np.int64)
    follows = np.array([f[2] + 4 for f in found] + [len(data)], np.int64)
    at = np.searchsorted(start, follows)
    broken = len(start)
    successor = np.append(np.where(start[np.minimum(at, broken - 1)] == follows, at, broken), broken)
    successor[broken - 1] = broken - 1
    reached = np.zeros(broken + 1, bool)
    reached[0] = start[0] == 0
    for _ in range(broken.bit_length()):
        reached[successor[reached]] = True
        successor = successor[successor]
    if not reached[broken - 1]:
        raise ValueError("the records of the archive do not lead to its end")
    return [found[i] for i in np.flatnonzero(reached[: broken - 1])]


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at a path: archive, offset, header fields by lower-case name, and payload.

    An archive is read by one task, which needs a few times its size in memory.
    A damaged archive is an error that names it.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = content.as_buffer().to_pybytes()
                try:
                    chain = record_chain(data)
                except ValueError as error:
                    raise ValueError(f"{name}: {error}") from error
                fields = []
                for start, payload, _ in chain:
                    lines = data[start : payload - 4].decode("utf-8", "replace").split(CRLF)[1:]
                    fields.append({k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)})
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * len(chain), pa.string()),
                        pa.array([c[0] for c in chain], pa.int64()),
                        pa.array([list(f.items()) for f in fields], pa.map_(pa.string(), pa.string())),
                        pa.array([data[a:b] for _, a, b in chain], pa.binary()),
                    ],
                    names=["archive", "offset", "fields", "payload"],
                )

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD)


def page_records(records: DataFrame) -> DataFrame:
    """What archived records say of each page: its id, type, full payload size and digest, and the page it refers to."""
    page = lambda name: F.regexp_extract(F.col("fields")[name], r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    revisit = F.col("fields")["warc-type"] == "revisit"
    digest = F.regexp_replace(F.col("fields")["warc-payload-digest"], "^sha256:", "")
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, F.col("fields")["payload-length"].cast("bigint")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, digest).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("fields")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
