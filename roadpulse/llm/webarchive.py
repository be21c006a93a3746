"""Web pages in WARC archives, written and read in chunks.

A page becomes a ``response`` record; of pages with equal payloads the one with
the largest id does, and the others become ``revisit`` records that name it.
A payload over ``CHUNK_BYTES`` is cut into one row per record and chunk number,
each stored as a WARC segment: the first in the response, the rest as
``continuation`` records behind it. Reading gives the same rows back, each with
the length and SHA-1 digest of the payload up to its end, so neither side ever
holds more than a chunk of an oversized page.

Spark's text writer and reader move the bytes, with the blank line that ends
every record as their line separator; any storage that Spark knows will do.
Archives must be gzip-compressed, as then no file is split between tasks.

Defined cases: a null payload is empty, and empty payloads are equal; a null
address is left out; rows without an id, and repeated rows of the largest id,
are responses; an archive that breaks off gives its last record without a row
marked ``last``; an empty table gives an empty archive.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.common import let, stored

CHUNK_BYTES = 1 << 20
BLANK_LINE = "\r\n\r\n"
RECORD_ID = "<urn:page:%s>"
CHUNKS = ("record_id string, record_type string, refers_to string, url string, chunk int, payload binary, "
          "payload_bytes long, payload_digest string, last boolean")


def base32_digest(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in the base32 form that archives use."""
    groups = [F.lpad(F.conv(F.substring(sha1, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(*parts: Column) -> Column:
    return F.format_string(RECORD_ID, F.concat_ws("-", *[p.cast("string") for p in parts]))


def record(block: Column, **fields: Column) -> Column:
    """One archive record without the blank line behind it. Fields that are null
    are left out; their names stand here with underscores."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block))),
                    F.lit(BLANK_LINE), block)


def http_head(n_bytes: Column) -> Column:
    return F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    n_bytes.cast("string"), F.lit(BLANK_LINE))


def revisits_of(pages: DataFrame, min_bytes: int) -> DataFrame:
    """The pages whose payload a page with a larger id has too, with its id in
    ``original``. Only digests are compared and shuffled."""
    latest = (pages.where((F.col("n") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("sha1", "check", "n")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("original")).where("first < original").drop("first"))
    return pages.join(latest, ["sha1", "check", "n"]).where("page_id < original")


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Writes ``page_id, url, html`` as an archive. Payloads shorter than
    ``min_bytes`` are stored each time they occur."""
    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"), html.alias("html")).withColumns(
        {"sha1": F.sha1("html"), "check": F.xxhash64("html"), "n": F.octet_length("html")})
    revisits = stored(revisits_of(stored(named.drop("html"), "page-digests"), min_bytes), "revisits")
    responses = named.join(revisits.select("page_id", "sha1").distinct(), ["page_id", "sha1"], "left_anti")
    cut = let(F.col("html").cast("binary"), lambda b: F.transform(
        F.sequence(F.lit(0), F.greatest(F.octet_length(b) - 1, F.lit(0)), F.lit(chunk_bytes)),
        lambda start: F.substring(b, start + 1, F.lit(chunk_bytes))))
    common = {"WARC_Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC_Target_URI": F.col("url"), "Content_Type": F.lit("application/http; msgtype=response"),
              "WARC_Payload_Digest": F.concat(F.lit("sha1:"), base32_digest(F.col("sha1")))}
    own, head, chunk = record_id(F.col("page_id")), http_head(F.col("n")), F.col("chunk").cast("string")
    several, number = F.col("n") > chunk_bytes, F.col("pos") + 1
    ends = F.when(number * chunk_bytes >= F.col("n"), F.octet_length(head) + F.col("n"))
    first = record(F.concat(head, chunk), WARC_Type=F.lit("response"), WARC_Record_ID=own, **common,
                   WARC_Segment_Number=F.when(several, F.lit(1)))
    more = record(chunk, WARC_Type=F.lit("continuation"), WARC_Record_ID=record_id(F.col("page_id"), F.lit("part"), number),
                  WARC_Date=common["WARC_Date"], WARC_Segment_Origin_ID=own, WARC_Segment_Number=number, WARC_Segment_Total_Length=ends)
    again = record(head, WARC_Type=F.lit("revisit"), WARC_Record_ID=own, **common, WARC_Refers_To=record_id(F.col("original")),
                   WARC_Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    rows = responses.select("page_id", "url", "sha1", "n", F.posexplode(cut).alias("pos", "chunk")).select(
        F.when(F.col("pos") == 0, first).otherwise(more).alias("value")).union(revisits.select(again))
    rows.write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(folder)


class Pieces:
    """The bytes of one file, taken from pieces between blank lines."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is not None:
            self.held += piece + BLANK_LINE.encode()
        return piece is not None

    def head(self) -> list[str]:
        """The lines up to the next blank line; none at the end of the file."""
        blank = BLANK_LINE.encode()
        while blank not in self.held:
            if not self.more():
                return []
        head, self.held = self.held.split(blank, 1)
        return head.decode("utf-8", "replace").split("\r\n")

    def take(self, n: int, most: int) -> Iterator[bytes]:
        """The next ``n`` bytes, or what is left, in parts of at most ``most``."""
        while n > 0:
            part, size = [], min(n, most)
            while size > 0 and (self.held or self.more()):
                part.append(self.held[:size])
                self.held = self.held[size:]
                size -= len(part[-1])
            if not part:
                return
            got = b"".join(part)
            n -= len(got)
            yield got


def fields_of(lines: list[str]) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(pieces: Iterator[bytes], payloads: bool, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for one file."""
    file = Pieces(pieces)
    owner, chunk, size, sha1 = {}, 0, 0, hashlib.sha1()
    while lines := file.head():
        if lines == [""]:  # the reader does not say whether a file's last piece had a blank line behind it
            continue
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not the start of an archive record: {lines[0][:80]!r}")
        fields = fields_of(lines[1:])
        left, kind = int(fields["content-length"]), fields.get("warc-type", "")
        http: dict[str, str] = {}
        if kind != "continuation":
            owner, chunk, size, sha1 = fields, 0, 0, hashlib.sha1()
            if left and fields.get("content-type", "").startswith("application/http"):
                head = file.head()
                left -= len("\r\n".join(head).encode()) + len(BLANK_LINE)
                http = fields_of(head[1:])
        open_end = "warc-segment-number" in fields and "warc-segment-total-length" not in fields
        about = owner.get("warc-record-id"), owner.get("warc-type"), owner.get("warc-refers-to"), owner.get("warc-target-uri")
        if kind == "revisit":
            yield *about, 0, None, int(http.get("content-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:"), True
        for part in file.take(left, chunk_bytes) if left else [b""] if kind != "revisit" else []:
            left -= len(part)
            size += len(part)
            sha1.update(part)
            yield (*about, chunk, part if payloads else None, size, base64.b32encode(sha1.digest()).decode(),
                   left == 0 and not open_end)
            chunk += 1
        list(file.take(len(BLANK_LINE), len(BLANK_LINE)))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    names, types = zip(*(c.split() for c in CHUNKS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(v, kinds[t]) for v, t in zip(zip(*rows), types)], list(names))


def read_archive(spark: SparkSession, folder: str, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per record and chunk of its payload, in ``CHUNKS``; length and
    digest are those of the payload up to the end of the chunk, so the row marked
    ``last`` has the record's own. Without ``payloads`` the bytes are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, piece) for batch in batches for file, piece in zip(
            batch.column("file").to_pylist(), batch.column("piece").to_pylist()))
        for _, of_file in groupby(rows, key=lambda r: r[0]):
            held, size = [], 0
            for row in read_records((piece for _, piece in of_file), payloads, chunk_bytes):
                held.append(row)
                size += len(row[5] or b"")
                if len(held) >= 10_000 or size >= 8 * chunk_bytes:
                    yield as_batch(held)
                    held, size = [], 0
            if held:
                yield as_batch(held)

    lines = spark.read.option("lineSep", BLANK_LINE).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(read, CHUNKS)
