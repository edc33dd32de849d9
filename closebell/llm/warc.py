"""Web pages to WARC archives and back, with segmented records and chunked bodies.

A page is an HTTP response whose body has chunked transfer coding. A long one is
cut into a first record and continuation records. Of equal payloads only the first
is stored; the others are revisit records that name its digest. Reading groups
continuations by their origin, orders them by segment number, checks the total
length and decodes the chunks.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.texts import small_batches
from closebell.sources.workspace import ensure_checkpoint_dir

LINE = b"\r\n"
RECORD_END = LINE + LINE
VERSION = b"WARC/1.1" + LINE
# Between two records. The writer never lets it appear inside one.
BETWEEN = RECORD_END + VERSION
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Shorter payloads are always stored.
REVISIT_BYTES = 100


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in chunked transfer coding. Chunks also end inside anything that reads as a new record."""
    out, at = [], 0
    while at < len(payload):
        end = min(at + size, len(payload))
        mark = payload.find(BETWEEN, at, end + len(BETWEEN))
        if mark >= 0:
            end = min(end, mark + len(RECORD_END) + 1)
        out.append(b"%x\r\n%b\r\n" % (end - at, payload[at:end]))
        at = end
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; a broken frame is an error."""
    out, at = [], 0
    while True:
        line = body.index(LINE, at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : at])
        if len(out[-1]) != size or body[at : at + 2] != LINE:
            raise ValueError("a chunk is shorter than its size line says")
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + RECORD_END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, revisit: bool, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without the blank lines after each."""
    common = {
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join(url.split()) if url else None,
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "Page-ID": page_id,
    }
    name = f"<urn:uuid:{uuid.uuid4()}>"
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Profile": profile} | common, status)
        return
    block = status + chunked(payload)
    cuts, at = [], 0
    while at < len(block):
        end = min(at + segment_bytes, len(block))
        if block.startswith((VERSION, LINE), end):
            end -= 1  # after the headers' blank line this would read as a new record
        cuts.append((at, end))
        at = end
    for number, (start, end) in enumerate(cuts, 1):
        first = number == 1
        headers = {
            "WARC-Type": "response" if first else "continuation",
            "WARC-Record-ID": name if first else f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Segment-Number": number if len(cuts) > 1 else None,
            "WARC-Segment-Origin-ID": None if first else name,
            "WARC-Segment-Total-Length": len(block) if 1 < number == len(cuts) else None,
        }
        yield _record(headers | common, block[start:end])


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write `pages` (page_id, url, html) as compressed WARC files to the new folder `path`.

    A null html is an empty payload. Of equal payloads of at least `revisit_bytes`
    the row with the smallest page_id becomes a response (all rows with that id, if
    it repeats), and the others revisit it. Without any id, all are responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    repeated = (
        rows.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1 and first_id is not null")
        .drop("n")
    )
    first = F.col("first_id").isNull() | F.col("page_id").eqNullSafe(F.col("first_id"))
    marked = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", (~first).alias("revisit"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "payload"):
            records = [r for row in batch.to_pylist() for r in page_records(**row, segment_bytes=segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = marked.mapInArrow(encode, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


RECORDS = "record_id string, kind string, page_id long, digest string, origin string, segment int, total long, block binary"


def parse_records(data: bytes) -> Iterator[dict[str, object]]:
    """The records in a piece of an archive, usually one.

    Each ends where its Content-Length says, since a line reader may miss the mark
    between two records where that crosses its buffer. A block that is too short,
    and anything but a record after it, is an error.
    """
    at = len(VERSION) if data.startswith(VERSION) else 0
    while at < len(data):
        start = data.find(RECORD_END, at) + len(RECORD_END)
        headers = {}
        for line in data[at : start - len(RECORD_END)].decode("utf-8", "replace").split("\r\n"):
            name, _, value = line.partition(":")
            headers[name.strip().lower()] = value.strip()
        end = start + int(headers["content-length"])
        rest = data[end : end + len(BETWEEN)]
        if end > len(data) or rest.strip(LINE) and rest != BETWEEN:
            raise ValueError(f"record {headers.get('warc-record-id')} does not end after {end - start} bytes")
        numbers = {name: int(value) for name, value in headers.items() if value.removeprefix("-").isdigit()}
        yield {
            "record_id": headers["warc-record-id"],
            "kind": headers["warc-type"],
            "page_id": numbers.get("page-id"),
            "digest": headers.get("warc-payload-digest", "").removeprefix("sha256:"),
            "origin": headers.get("warc-segment-origin-id"),
            "segment": numbers.get("warc-segment-number"),
            "total": numbers.get("warc-segment-total-length"),
            "block": data[start:end],
        }
        at = end + len(BETWEEN) if rest == BETWEEN else len(data)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in `path`, segments still apart. Uncompressed files are read in splits."""
    schema = pa.schema(
        [("record_id", pa.string()), ("kind", pa.string()), ("page_id", pa.int64()), ("digest", pa.string())]
        + [("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "value"):
            records = [r for value in batch["value"].to_pylist() for r in parse_records(value)]
            yield pa.RecordBatch.from_pylist(records, schema)

    lines = spark.read.option("lineSep", BETWEEN.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORDS)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive, whole again: page_id, record_type, digest (as stored) and payload.

    Only segmented records are shuffled, grouped by the record they continue. A
    missing or repeated segment, a wrong total length or a broken chunk is an
    error. A revisit record has no payload of its own (null).
    """
    records = read_records(spark, path)
    whole = records.filter("segment is null").select("page_id", "kind", "digest", "block")
    segments = (
        records.filter("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("origin"))
        .agg(
            F.min("page_id").alias("page_id"),
            F.min("digest").alias("digest"),
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        )
    )
    block = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["block"]))
    complete = (F.element_at("parts", -1)["segment"] == F.size("parts")) & (F.octet_length(block) == F.col("total"))
    joined = segments.select(
        "page_id",
        F.lit("response").alias("kind"),
        "digest",
        F.when(F.coalesce(complete, F.lit(False)), block)
        .otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "origin")))
        .alias("block"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "block"):
            payloads = []
            for kind, block in zip(batch["kind"].to_pylist(), batch["block"].to_pylist(), strict=True):
                head, _, body = block.partition(RECORD_END)
                framed = b"transfer-encoding: chunked" in head.lower()
                payloads.append(None if kind == "revisit" else unchunked(body) if framed else body)
            columns = [batch["page_id"], batch["kind"], batch["digest"], pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "record_type", "digest", "payload"])

    schema = "page_id long, record_type string, digest string, payload binary"
    return whole.unionByName(joined).mapInArrow(decode, schema)


def page_digests(pages: DataFrame) -> DataFrame:
    """Per page that `read_pages` returns: its payload's length and SHA-256, its type and the page it refers to.

    A revisit takes them from the response with the digest that it names. The
    digest of a response is computed from the payload that was read.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    slim = pages.select(
        "page_id",
        "record_type",
        F.when(F.col("payload").isNull(), F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("bytes"),
    ).checkpoint()
    stored = (
        slim.filter("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.first("bytes").alias("payload_bytes"))
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("first_id"))
    return slim.join(stored, "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )
