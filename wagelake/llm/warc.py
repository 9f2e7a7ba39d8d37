"""Web archives: writing pages as WARC records and reading them back in chunks.

The writer stores each distinct payload once. Records with an equal payload
become revisit records that refer to it and hold only the HTTP header.

The reader never holds a whole record. It streams an archive and gives one row
per chunk of a payload, numbered within its record, with the SHA-1 digest of the
payload up to that chunk. The last chunk's row therefore carries the digest and
length of the whole payload, and payloads of any size can be checked, filtered
or copied with the memory of one chunk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.llm.stored import stored
from wagelake.sources.streams import open_stream

CHUNK_BYTES = 1 << 20
#: Chunk rows are handed to Spark in batches of about this size.
BATCH_BYTES = 8 << 20
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CHUNKS = ("archive string, record_id string, record_type string, target_uri string, "
          "refers_to string, stated_digest string, stated_bytes long, chunk_no int, "
          "chunk binary, bytes_so_far long, digest_so_far string, is_last boolean")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives state it."""
    digest = F.sha1(data)
    # Five hexadecimal digits are 20 bits, and so are four digits in base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), HEX_DIGITS, BASE32)


def revisits(records: DataFrame, id_col: str, payload: Column) -> DataFrame:
    """The records that repeat another's payload: (__id, __digest, __refers_to).

    Of equal payloads the record with the largest id is the one referred to.
    Only digests are compared, counted with map-side combining, so that a payload
    shared by very many records needs no task of its own.
    """
    ids = records.select(F.col(id_col).alias("__id"), base32_sha1(payload).alias("__digest"))
    shared = stored(ids.groupBy("__digest").agg(F.max("__id").alias("__refers_to"),
                                                F.count("*").alias("n")).where("n > 1").drop("n"),
                    "shared_payloads")
    return stored(ids.join(shared, "__digest").where("__id <> __refers_to").distinct(), "revisits")


def write_warc(records: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str,
               content_type: str = "text/html; charset=utf-8") -> None:
    """Write a record for each row, compressed, into new files below ``path``.

    A null payload counts as empty and a null address is left out. All other
    columns are ignored. Ids name the records and should be unique; rows that
    repeat an id and its payload become equal records. Files appear only once
    their task has succeeded, so a lost executor leaves no partial archive.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    known = revisits(records, id_col, payload)
    rows = records.select(F.col(id_col).alias("__own_id"), F.col(uri_col).cast("string").alias("uri"),
                          payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.join(known, (F.col("__own_id") == F.col("__id"))
                     & (F.col("digest") == F.col("__digest")), "left")
    again = F.col("__refers_to").isNotNull()

    def urn(col: str) -> Column:
        return F.concat(F.lit("<urn:record:"), F.url_encode(F.col(col).cast("string")), F.lit(">"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("__own_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(
            F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(
            line("WARC-Refers-To", urn("__refers_to")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/"
                                       "identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http)
    # The line separator completes the two line ends after a record.
    rows.select(F.concat(record.cast("binary"), body, F.lit(b"\r\n")).cast("string")).write.option(
        "lineSep", "\r\n").option("compression", "gzip").text(path)


def _headers(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the blank line, by lower-case name, and their length in bytes."""
    fields, size = {}, 0
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size + len(line)


def _urn(value: str | None) -> str | None:
    return unquote_plus(value.strip("<>").removeprefix("urn:record:")) if value else None


def read_records(stream: io.BufferedReader, archive: str, chunk_bytes: int = CHUNK_BYTES):
    """Yield a row (CHUNKS) for each chunk of each record of an open archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{archive}: expected a record, found {version[:40]!r}")
        fields, _ = _headers(stream)
        left = int(fields["content-length"])
        stated = None
        if fields.get("content-type", "").startswith("application/http"):
            http, size = _headers(stream)
            left -= size
            stated = int(http["content-length"]) if http.get("content-length") else None
        base = (archive, _urn(fields.get("warc-record-id")), fields.get("warc-type"),
                fields.get("warc-target-uri"), _urn(fields.get("warc-refers-to")),
                fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, stated)
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise ValueError(f"{archive}: record {base[1]} ends too early")
            digest.update(chunk)
            left -= len(chunk)
            done += len(chunk)
            yield (*base, number, chunk, done,
                   base64.b32encode(digest.digest()).decode(), left == 0)
            number += 1
            if not left:
                break


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of all archives below ``path``, one row per chunk of a payload.

    Archives may be compressed. An empty payload has one row with an empty chunk,
    and so has a revisit record, whose ``stated_digest`` and ``stated_bytes``
    describe the payload that it refers to. ``stated_*`` repeat the archive's own
    headers; ``*_so_far`` are computed from the bytes read. A damaged or cut-off
    archive raises an error that names it.
    """
    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        path).select("path")
    names = [field.split()[0] for field in CHUNKS.split(", ")]

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with open_stream(archive) as raw:
                    stream = io.BufferedReader(raw, 1 << 16)
                    if stream.peek(2)[:2] == b"\x1f\x8b":
                        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
                    for row in read_records(stream, archive, chunk_bytes):
                        rows.append(row)
                        size += len(row[8]) + 300
                        if size > BATCH_BYTES:
                            yield _batch(rows, names)
                            rows, size = [], 0
        if rows:
            yield _batch(rows, names)

    return archives.mapInArrow(run, CHUNKS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"stated_bytes": pa.int64(), "chunk_no": pa.int32(), "chunk": pa.binary(),
             "bytes_so_far": pa.int64(), "is_last": pa.bool_()}
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds.get(name, pa.string())) for name, values in zip(names, zip(*rows))],
        names=names)
