"""Write web pages to WARC archives and read them back, long payloads in segments.

A page becomes an HTTP response in chunked transfer framing.  Its block is cut
into a first record and ``continuation`` records once it passes a set length;
readers group these by the first record's id, order them by number, check the
total length and undo the framing.  Pages whose payload another page has as
well are stored as ``revisit`` records that name the kept response.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm.graph import written
from monthline.session import run_dir
from monthline.sources.tables import table_path

VERSION = b"WARC/1.1"
SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
FILE_BYTES = 16 * 1024 * 1024
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "record_id string, type string, refers_to string, digest string, origin string, segment int, total long, block binary"
FIELDS = {"WARC-Record-ID": "record_id", "WARC-Type": "type", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "digest", "WARC-Segment-Origin-ID": "origin"}


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if len(body) < at or body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk ends before its stated size")
        parts.append(body[end + 2 : at])
        at += 2


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, out of its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) else body


def record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record without the line break that ends it, which the file writer adds."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return VERSION + b"\r\n" + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n"


def page_records(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, segment: int) -> list[bytes]:
    """The response record of a page and its continuations, or its revisit record."""
    name, target = f"<urn:page:{page}>", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    common = [("WARC-Target-URI", target), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        kept = [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        return [record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *common, *kept], HTTP_HEAD + b"0\r\n\r\n")]
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    records = [record([("WARC-Type", "response"), ("WARC-Record-ID", name), *common, ("WARC-Segment-Number", "1" if len(parts) > 1 else "")], parts[0])]
    for i, part in enumerate(parts[1:], 2):
        total = [("WARC-Segment-Total-Length", str(len(block)))] if i == len(parts) else []
        fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{page}:{i}>"), ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", str(i)), ("WARC-Date", "1970-01-01T00:00:00Z")]
        records.append(record(fields + total, part))
    return records


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, by the stated lengths."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["Content-Length"])
        if archive[at : at + 4] != b"\r\n\r\n":
            raise ValueError("a record ends before its stated length")
        yield fields, archive[end + 4 : at]
        at += 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least: int = 100, segment: int = SEGMENT_BYTES) -> None:
    """Write one record or chain of segments per page to compressed WARC files in a new folder.

    Of equal payloads of ``least`` bytes or more, that of the smallest id is a
    response and the others revisit it.  Null payloads are empty; ids must be
    unique and not null.  Spark's committer writes the files, so a lost task
    leaves no broken archive.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("long", F.octet_length("payload") >= least)
    named = rows.where("long").select("id", "digest")  # payloads stay where they are until their records are dealt to files
    firsts = named.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = named.join(firsts, "digest").where("first < id").select("id", "first")
    size = rows.agg(F.sum(F.octet_length("payload") + 1000)).first()[0] or 0

    @arrow_udf("array<binary>")
    def records(page: pa.Array, url: pa.Array, payload: pa.Array, digest: pa.Array, refers: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (page, url, payload, digest, refers)))
        return pa.array([page_records(str(a), b, c, d, None if e is None else str(e), segment) for a, b, c, d, e in rows], pa.list_(pa.binary()))

    rows = rows.repartition(int(size // FILE_BYTES) + 1, "id").join(revisits, "id", "left")
    rows = rows.select(F.explode(records("id", "url", "payload", "digest", "first")).alias("record")).select(F.col("record").cast("string"))
    rows.write.option("lineSep", "\r\n").text(folder, compression="gzip")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete response or revisit of the archives, compressed or not: ids, digest as stated and the payload.

    Columns ``record_id``, ``type``, ``refers_to``, ``digest`` and ``payload``.
    Continuations may lie in other files than their first record.  A missing
    segment or a wrong total length fails the read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                content = archive.as_buffer().to_pybytes()
                for fields, block in records_of(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
                    rows.append([*(fields.get(x) for x in FIELDS), int(fields.get("WARC-Segment-Number", 0)), int(fields.get("WARC-Segment-Total-Length", 0)), block])
                    held += len(block)
                    if held > 4_000_000:
                        yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], [*FIELDS.values(), "segment", "total", "block"])
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], [*FIELDS.values(), "segment", "total", "block"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    return reassembled(files.mapInArrow(parse, RECORD))


def reassembled(records: DataFrame) -> DataFrame:
    """Join continuation records to their first record and undo the transfer framing."""

    @arrow_udf("binary")
    def payload(parts: pa.Array) -> pa.Array:
        return pa.array([http_payload(b"".join(x)) for x in parts.to_pylist()], pa.binary())

    columns = ["record_id", "type", "refers_to", "digest"]
    whole = records.where("segment = 0").select(*columns, F.array("block").alias("parts"))
    cut = records.where("segment > 0").groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[1:]),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        F.sum(F.octet_length("block")).alias("bytes"), F.max("segment").alias("last"))
    complete = (F.size("parts") == F.col("last")) & (F.col("bytes") == F.col("total"))
    parts = F.when(complete, F.transform("parts", lambda x: x["block"])).otherwise(F.raise_error(F.format_string("segments of %s are missing", "record_id")))
    return whole.union(cut.select(*columns, parts.alias("parts"))).select(*columns, payload("parts").alias("payload"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record and payload.

    A revisit has the payload of the response it names; a payload that does not
    match its stated digest fails the job.
    """
    folder = f"{run_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(table_path(base_dir, "pages")), folder)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    found = read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "type", F.when(F.col("type") == "revisit", page("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest"), F.regexp_replace("digest", "^sha256:", "").alias("stated"))
    found = written(found, f"{folder}-read")
    kept = found.where("type = 'response'").select(F.col("page_id").alias("response_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    digest = F.when(F.col("stated") == F.col("payload_digest"), F.col("payload_digest")).otherwise(F.raise_error(F.format_string("page %s differs from its digest", "page_id")))
    return found.join(kept, F.coalesce("refers_to", "page_id") == F.col("response_id"), "left").select("page_id", "payload_bytes", digest.alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
