"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickband.llm.common import saved

# Fields behind the URL in a record's header line, by format version.
FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
LEAST_REVISIT = 100  # shorter payloads are stored again rather than referred to
RECORD_END = "\r\n\r\n"
PIECE_BYTES = 8 << 20  # compressed records written at once, about
PIECES_PER_FILE = 8
BATCH_BYTES = 16 << 20  # payloads read at once, about

ARC_RECORD = (
    "archive string, offset long, url string, ip string, date string, mime string, declared long,"
    " http string, payload binary, payload_bytes long, payload_digest string"
)
WARC_RECORD = "headers map<string,string>, http string, payload binary"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its blank line, and body; a block that is no HTTP response has no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block, b"") if end is None else (block[: end.end()], block[end.end() :])


def _opened(content: bytes) -> io.BufferedIOBase:
    """A file's content, unzipped bit by bit if it is gzipped."""
    data = io.BytesIO(content)
    return gzip.GzipFile(fileobj=data) if content[:2] == b"\x1f\x8b" else data


def _in_batches(rows: Iterator[tuple], payload: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of limited size; ``payload`` is the place of their largest value."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[payload])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*part), schema)], schema=schema)


def read_records(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, plain or gzipped, by their header lines and declared lengths.

    The file's first record names the format version, which decides the fields of all header lines;
    without one, version 1 is assumed. Lines that are no header are skipped. A record cut off by the
    end of the file keeps what is there.
    """
    data = _opened(content)
    version = b"1"
    while line := data.readline():
        at = data.tell() - len(line)
        start = line.startswith(b"filedesc://")
        fields = FIELDS[b"1" if start and line.count(b" ") == 4 else version if not start else b"2"]
        parts = line.strip().rsplit(b" ", len(fields))
        if len(parts) <= len(fields) or not parts[-1].isdigit():
            continue
        block = data.read(int(parts[-1]))
        if start and block.split(b" ", 1)[0] in FIELDS:
            version = block.split(b" ", 1)[0]
        row = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts[1:])))
        yield row | {"url": parts[0].decode("utf-8", "replace"), "at": at, "block": block}


def arc_records(archives: DataFrame) -> DataFrame:
    """Records of ARC files, one row each, with the SHA-256 of their payload.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile`` source gives them. The payload
    is the body of an HTTP response, or the whole block of another record. A null or empty file has
    no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(ARC_RECORD))

    def rows(b: pa.RecordBatch) -> Iterator[tuple]:
        for path, content in zip(b.column("path").to_pylist(), b.column("content")):
            for r in read_records(content.as_py() or b""):
                http, payload = _split_http(r["block"])
                digest = hashlib.sha256(payload).hexdigest()
                known = path, r["at"], r["url"], r["ip"], r["date"], r["mime"], int(r["length"])
                yield *known, http.decode("latin-1"), payload, len(payload), digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from _in_batches(rows(b), 8, schema)

    return archives.select("path", "content").mapInArrow(run, ARC_RECORD)


def convert(records: DataFrame, first_by: str = "offset") -> DataFrame:
    """Give ARC records the identity that WARC asks for.

    ``records`` is ``arc_records`` output, perhaps with more columns. Adds ``record_id`` (a UUID made
    from archive and offset, so reruns agree), ``warc_date``, ``warc_type``, ``refers_to_id`` and
    ``refers_to``. Records of version blocks become ``warcinfo``, HTTP responses ``response`` and
    others ``resource``. Of HTTP responses with equal payloads of ``LEAST_REVISIT`` bytes or more, the
    one with the smallest ``first_by`` stays a response and the others become ``revisit``, with its id
    and its ``first_by`` in the last two columns.
    """
    place = F.md5(F.concat_ws(" ", "archive", "offset"))
    record_id = F.regexp_replace(place, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-5$3-8$4-$5")
    date = F.rpad(F.regexp_replace("date", r"\D", ""), 14, "0")
    warc_date = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    kind = F.when(F.col("url").startswith("filedesc://"), "warcinfo").when(F.col("http") != "", "response")
    records = records.withColumns(
        {"record_id": record_id, "warc_date": warc_date, "warc_type": kind.otherwise("resource")}
    )
    large = (F.col("warc_type") == "response") & (F.col("payload_bytes") >= LEAST_REVISIT)
    firsts = (
        records.where(large)
        .groupBy(F.col("payload_digest").alias("same"))
        .agg(F.min(F.struct(F.col(first_by).alias("by"), "record_id")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("same", "first")
    )
    found = records.withColumn("same", F.when(large, F.col("payload_digest")).otherwise(F.col("record_id")))
    again = F.col("first.record_id") != F.col("record_id")
    return (
        found.join(saved(firsts), "same", "left")
        .withColumn("warc_type", F.when(again, "revisit").otherwise(F.col("warc_type")))
        .withColumn("refers_to_id", F.when(again, F.col("first.record_id")))
        .withColumn("refers_to", F.when(again, F.col("first.by")))
        .drop("same", "first")
    )


def zipped(record: bytes) -> bytes:
    """A record as a gzip member of its own, ending in a zero byte.

    A member ends in the high byte of its length, which is zero below 16 MiB. After a longer one comes an empty member.
    """
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed records end to end, in pieces of limited size, without the last zero byte."""
    members, size = [], 0
    for b in batches:
        for record in b.column("record"):
            members.append(zipped(record.as_py()))
            size += len(members[-1])
            if size >= PIECE_BYTES:
                yield pa.RecordBatch.from_pydict({"piece": [b"".join(members)[:-1]]})
                members, size = [], 0
    if members:
        yield pa.RecordBatch.from_pydict({"piece": [b"".join(members)[:-1]]})


def write_warc(records: DataFrame, folder: str, extra: dict[str, Column] | None = None) -> None:
    """Write converted records to gzipped WARC files in a new folder.

    A revisit keeps its HTTP head but not its payload. ``extra`` adds header fields by name; null
    values leave a field out. Each record is a gzip member of its own, so readers can begin at any of them. A file
    has about 64 MiB at most, unless a single record is larger.

    Spark's text writer stores the bytes; the zero byte in which every piece ends is its line separator.
    """
    revisit = F.col("warc_type") == "revisit"
    http = F.col("http") != ""
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.col("warc_type"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Date": F.col("warc_date"),
        "WARC-Target-URI": F.when(F.col("warc_type") != "warcinfo", F.col("url")),
        "WARC-IP-Address": F.when((F.col("ip") != "0.0.0.0") & (F.col("warc_type") != "warcinfo"), F.col("ip")),
        "WARC-Payload-Digest": F.when(http, F.concat(F.lit("sha256:"), "payload_digest")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), "refers_to_id", F.lit(">"))),
        **(extra or {}),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.octet_length(F.encode("http", "ISO-8859-1")) + F.octet_length(body),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v.cast("string")) for k, v in fields.items()])
    record = F.concat(F.encode(F.concat(lines, F.lit(RECORD_END)), "UTF-8"), F.encode("http", "ISO-8859-1"), body, F.encode(F.lit(RECORD_END), "UTF-8"))
    pieces = records.select(record.alias("record")).mapInArrow(_pieces, "piece binary")
    out = pieces.select(F.col("piece").cast("string").alias("value")).write
    out.option("lineSep", "\0").option("maxRecordsPerFile", PIECES_PER_FILE).text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the WARC files in a folder: ``headers``, ``http`` (the HTTP head) and ``payload``."""

    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD))

    def rows(content: bytes) -> Iterator[tuple]:
        data = _opened(content)
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            http, payload = _split_http(data.read(int(headers["Content-Length"])))
            yield list(headers.items()), http.decode("latin-1"), payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for content in b.column("content"):
                yield from _in_batches(rows(content.as_py()), 2, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, WARC_RECORD)
