"""WARC archives: write records as gzip members, read them back by byte ranges.

Every record is a gzip member of its own, so an archive can be read from the
middle.  Tasks get byte ranges, not files: each scans its range for the bytes
that can start a member, accepts a place only where a WARC header decodes, and
owns the records that start inside its range, reading past its end to finish
the last one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
#: Payloads below this many bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20

RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload binary"
)


def with_revisits(df: DataFrame, record_id: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Mark which records repeat another's payload: adds ``record_type`` and ``refers_to``.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    largest id is the ``response`` (each, if rows repeat it); the others are
    ``revisit`` and refer to it.  Smaller payloads are always ``response``; a null payload is empty.
    Columns of these two names are replaced.
    """
    keyed = df.drop("record_type", "refers_to").withColumn(
        "__digest",
        F.when(
            F.octet_length(F.col(payload)) >= min_bytes,
            F.concat(F.sha1(F.col(payload)), F.octet_length(F.col(payload)).cast("string")),
        ),
    )
    first = (
        keyed.where(F.col("__digest").isNotNull())
        .groupBy(F.col("__digest").alias("__of"))
        .agg(F.max(record_id).alias("__response"), F.count("*").alias("__copies"))
        .where("__copies > 1")
    )
    is_revisit = F.col("__response") > F.col(record_id)
    return (
        keyed.join(first, F.col("__digest") == F.col("__of"), "left")
        .withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(is_revisit, F.col("__response")))
        .drop("__digest", "__of", "__response", "__copies")
    )


def _member(record_id: str, kind: str, uri: str, refers_to: str | None, payload: bytes) -> bytes:
    """One WARC record as a gzip member."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = b"" if kind == "revisit" else payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(uri.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:record:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    lines.append(f"Content-Length: {len(body)}")
    return zlib.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", wbits=31)


def write_warc(df: DataFrame, path: str, record_id: str, uri: str, payload: str) -> None:
    """Write each row as a WARC record to new gzip archives in the folder ``path``.

    ``df`` carries ``record_type`` and ``refers_to`` (see ``with_revisits``).
    A null id, payload or address is stored empty, and white space in an
    address becomes single spaces.  Spark's own file writer stores
    the members, so a repeated task leaves no second copy.  That writer ends
    each row with a separator; a gzip member ends with a zero byte unless it
    holds 16 MB or more, so the zero is the separator, and an empty member
    follows the larger ones.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                out = []
                for row in batch.slice(at, 200).to_pylist():
                    data = _member(
                        row["id"] or "", row["kind"], row["uri"] or "", row["refers_to"], row["payload"] or b""
                    )
                    out.append((data if data[-1] == 0 else data + EMPTY_MEMBER)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    rows = df.select(
        F.col(record_id).cast("string").alias("id"),
        F.col("record_type").alias("kind"),
        F.col(uri).alias("uri"),
        F.col("refers_to").cast("string").alias("refers_to"),
        F.col(payload).cast("binary").alias("payload"),
    )
    (
        rows.mapInArrow(members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .text(path)
    )


def _parse(record: bytes) -> dict | None:
    """The fields of an unpacked record, or None if it isn't one."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not found:
        return None
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdigit():
        return None
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    payload = rest[: int(fields["content-length"])]
    if kind == "revisit" and digest.lower().startswith("sha1:") and len(digest) == 37:
        payload_digest = base64.b32decode(digest[5:].upper()).hex()
    else:
        payload_digest = hashlib.sha1(payload).hexdigest()

    def plain(value: str | None) -> str | None:
        return None if value is None else value.strip("<>").removeprefix("urn:record:")

    return {
        "record_id": plain(fields.get("warc-record-id")),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": plain(fields.get("warc-refers-to")),
        "payload_digest": payload_digest,
        "payload": payload,
    }


def _unpacked(source: pa.NativeFile, data: bytes) -> tuple[dict | None, bytes]:
    """The record in the gzip member that ``data`` begins with, and the bytes read past it.

    Reads on from ``source`` as needed, and gives up once it can't be a record.
    """
    unpack, parts, size = zlib.decompressobj(wbits=31), [], 0
    try:
        while True:
            parts.append(unpack.decompress(data))
            size += len(parts[-1])
            if size and not b"".join(parts[:6])[:5].startswith(b"WARC/"[:size]):
                return None, b""
            if unpack.eof:
                return _parse(b"".join(parts)), unpack.unused_data
            data = source.read(READ_BYTES)
            if not data:
                return None, b""
    except zlib.error:
        return None, b""


def records_in_range(source: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The WARC records whose gzip member starts in the bytes ``start`` to ``end`` of a file."""
    source.seek(start)
    place, data = start, b""
    while place < end:
        at = data.find(GZIP_MAGIC)
        if at < 0:
            kept = data[-(len(GZIP_MAGIC) - 1) :]
            more = source.read(READ_BYTES)
            if not more:
                return
            place += len(data) - len(kept)
            data = kept + more
            continue
        place += at
        if place >= end:
            return
        record, rest = _unpacked(source, data[at:])
        if record is None:
            place, data = place + 1, b""
            source.seek(place)
        else:
            yield record
            place, data = source.tell() - len(rest), rest


def store_uri(path: str) -> str:
    """The path as Arrow names it: Hadoop's ``s3a`` and ``s3n`` are plain ``s3`` there."""
    scheme, colon, rest = path.partition(":")
    return f"s3:{rest}" if colon and scheme in ("s3a", "s3n") else path


def read_warc(spark: SparkSession, path: str, range_bytes: int = 32 << 20) -> DataFrame:
    """Read all records of the gzip WARC archives in the folder ``path``.

    Archives are cut into ranges of ``range_bytes``, so a single large archive
    is read by many tasks.  A revisit has an empty payload and carries the
    digest in its header; other digests are computed from the payload read.
    Bytes that look like a member but hold no WARC header are passed over, and
    a folder without archives gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    ranges = (
        files.where("length > 0")
        .select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
        .select("path", "start", F.least(F.col("start") + range_bytes, F.col("length")).alias("end"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(store_uri(row["path"]))
                with store.open_input_file(name) as source:
                    held, size = [], 0
                    for record in records_in_range(source, row["start"], row["end"]):
                        held.append(record)
                        size += len(record["payload"])
                        if size >= READ_BYTES or len(held) >= 1000:
                            yield pa.RecordBatch.from_pylist(held, schema=_ARROW)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema=_ARROW)

    tasks = max(spark.sparkContext.defaultParallelism, 1)
    return ranges.repartition(4 * tasks, "path", "start").mapInArrow(run, RECORDS)


_ARROW = pa.schema(
    [(name, pa.binary() if name == "payload" else pa.string()) for name in (c.split()[0] for c in RECORDS.split(", "))]
)


def with_full_payload_size(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes``: the size of the payload, for a revisit that of the record it refers to.

    A revisit whose record is missing has null.
    """
    sized = records.withColumn("__size", F.octet_length("payload").cast("long")).drop("payload", "payload_bytes")
    revisits = sized.where("record_type = 'revisit'")
    stored = sized.where("record_type <> 'revisit'")
    referred = stored.select(
        F.col("record_id").alias("__id"), "__size"
    ).groupBy("__id").agg(F.max("__size").alias("payload_bytes"))
    return (
        stored.withColumnRenamed("__size", "payload_bytes")
        .unionByName(
            revisits.drop("__size").join(referred, F.col("refers_to") == F.col("__id"), "left").drop("__id")
        )
    )
