"""WARC archives written and read as tables of payload chunks.

A payload never has to be in memory whole: it travels as rows of record id and
chunk number.  The writer streams the chunks of each record into a compressed
archive, and the reader turns archives back into chunk rows that carry the
length and the SHA-256 digest of the payload up to and including that chunk.

Every task writes archives under names of its own, and only the archives that a
finished task has listed are read, so a lost or repeated task leaves no trace in
the result.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.session import Stager

#: Bytes of payload in a chunk row.
CHUNK_BYTES = 16 << 10
#: A new archive is begun once the current one has grown to this size.
ARCHIVE_BYTES = 1 << 30
#: Payloads below this size are always stored, never replaced by a reference.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31  # zlib's window bits for a gzip member
#: Decompressed bytes that a reader takes at a time.
PIECE_BYTES = 256 << 10
#: Record types that are returned; others, such as warcinfo and request, are passed over.
PAYLOAD_TYPES = ("response", "revisit")

CHUNKS = ("record_id string, record_type string, refers_to string, url string, stated_bytes long, stated_digest string, "
          "chunk_no long, chunk binary, bytes_so_far long, digest_so_far string, last boolean")
MANIFEST = "archive string, records long"


def _head(row: dict, date: str) -> bytes:
    """The WARC header and the HTTP header of a record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:record:{row['record_id']}>"),
        ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + (0 if revisit else row["payload_bytes"]))]
    if row["url"]:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"])))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:record:{row['refers_to']}>")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode("utf-8", "surrogatepass") + http


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        done, out, member, name = [], None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if out is not None and out.tell() > ARCHIVE_BYTES:
                        out.close()
                        out = None
                    if out is None:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                        done.append([f"{folder}/{name}", 0])
                    member = zlib.compressobj(3, zlib.DEFLATED, GZIP)
                    out.write(member.compress(_head(row, date)))
                out.write(member.compress(row["chunk"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    done[-1][1] += 1
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": [a for a, _ in done], "records": pa.array([n for _, n in done], pa.int64())})

    return run


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", payload: str = "html", url: str = "url",
                   date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one record for each page and return the list of archives.

    Of equal payloads of at least 100 bytes, the page with the smallest key is
    stored (``response``); the others refer to it (``revisit``).  A missing
    payload is empty, a missing address is left out.  Keys must be unique and
    without NULLs; of rows that repeat a key each gets its own record.  An empty
    table gives no archive.  ``folder`` must be one that all executors share."""
    stage = Stager(pages.sparkSession, "warc")
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    heads = stage(pages.select(F.col(key).alias("key"), F.octet_length(body).cast("long").alias("size"),
                               F.sha2(body, 256).alias("digest")), "digests")
    large = heads.filter(F.col("size") >= REVISIT_BYTES)
    # Written first, so that Spark can split the partition of a payload with very many copies.
    copied = stage(large.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n"))
                   .filter("n > 1").drop("n"), "copied")
    revisits = stage(large.join(copied, "digest").filter("key != first").select("key", "first").distinct(), "revisits")

    source = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"))
    rows = source.join(revisits, "key", "left").withColumn("size", F.octet_length("body").cast("long"))
    stored = F.when(F.col("first").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk_bytes) - 1, F.lit(0))
    # The payload is bound as the variable of a function, so it is copied once, not for each chunk.
    held = F.array(F.when(F.col("first").isNull(), F.col("body")).otherwise("").cast("binary"))
    places = F.sequence(F.lit(0).cast("long"), "last_no")
    cut = F.flatten(F.transform(held, lambda b: F.transform(places, lambda i: F.substring(b, (i * chunk_bytes + 1).cast("int"), chunk_bytes))))
    chunks = (rows.withColumn("payload_digest", F.sha2("body", 256)).withColumn("last_no", last)
              .select(F.col("key").cast("string").alias("record_id"), F.col("first").cast("string").alias("refers_to"), "url",
                      F.col("size").alias("payload_bytes"), "payload_digest", "last_no", F.posexplode(cut).alias("chunk_no", "chunk"))
              .withColumn("last", F.col("chunk_no") == F.col("last_no")).drop("last_no"))
    return stage(chunks.mapInArrow(_writer(folder, date), MANIFEST), "archives")


class _Archive:
    """Decompressed bytes of an archive, taken piece by piece."""

    def __init__(self, stream):
        self.stream, self.member, self.held = stream, zlib.decompressobj(GZIP), b""

    def more(self) -> bool:
        raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        if self.member.eof:
            self.member = zlib.decompressobj(GZIP)
        raw = raw or self.stream.read(64 << 10)
        piece = self.member.decompress(raw, PIECE_BYTES)
        self.held += piece
        return bool(raw or piece)

    def head(self) -> tuple[dict[str, str], int] | None:
        """Fields up to the next empty line, by lower-case name, and the bytes they
        take; None at the end of the archive."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                return None
        lines, self.held = self.held[:end].decode("utf-8", "surrogatepass").split("\r\n"), self.held[end + 4:]
        fields = (x.partition(":") for x in lines[1:])
        return {k.strip().lower(): v.strip(" \t") for k, _, v in fields}, end + 4

    def take(self, size: int) -> bytes:
        while len(self.held) < size and self.more():
            pass
        if len(self.held) < size:
            raise ValueError("the archive ends inside a record")
        piece, self.held = self.held[:size], self.held[size:]
        return piece


def _name(field: str | None) -> str | None:
    """A record id without its brackets, and without the prefix of this module's own ids."""
    return field and field.removeprefix("<").removesuffix(">").removeprefix("urn:record:")


def _records(archive: _Archive, chunk_bytes: int, payloads: bool) -> Iterator[tuple]:
    while (found := archive.head()) is not None:
        warc, left = found[0], int(found[0]["content-length"])
        if warc["warc-type"] not in PAYLOAD_TYPES or not warc.get("content-type", "").startswith("application/http"):
            while left:
                left -= len(archive.take(min(chunk_bytes, left)))
            archive.take(4)
            continue
        http, size = archive.head()
        left -= size
        stated = int(http["content-length"]) if http.get("content-length", "").isdigit() else left
        so_far, digest = 0, hashlib.sha256()
        for chunk_no in range(max(1, -(-left // chunk_bytes))):
            chunk = archive.take(min(chunk_bytes, left))
            digest.update(chunk)
            left, so_far = left - len(chunk), so_far + len(chunk)
            if payloads or not left:
                yield (_name(warc["warc-record-id"]), warc["warc-type"], _name(warc.get("warc-refers-to")), warc.get("warc-target-uri"), stated,
                       warc.get("warc-payload-digest", "").removeprefix("sha256:") or None, chunk_no, chunk if payloads else None, so_far, digest.hexdigest(), not left)
        archive.take(4)


def read_archives(archives: DataFrame, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of all listed gzip archives, one archive to a task.

    Archives of other writers may name records in any way and leave out digests and
    the length in the HTTP header; the record's own length counts.  Records without
    an HTTP response are passed over.
    ``stated_bytes`` and ``stated_digest`` come from the headers and hold for
    revisits too.  Without ``payloads`` only the last chunk row of each record is
    returned, and no payload bytes."""
    kinds = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}.get(k, pa.string()))
                       for n, k in (c.split() for c in CHUNKS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as stream:
                    rows = []
                    for row in _records(_Archive(stream), chunk_bytes, payloads):
                        rows.append(row)
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    count = max(1, archives.count())
    return archives.select("archive").repartitionByRange(count, "archive").mapInArrow(run, CHUNKS)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    folder = Stager(spark, "page-archives").folder.path("archives")
    records = read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder), payloads=False)
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.col("record_id").cast("long").alias("page_id"), F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
