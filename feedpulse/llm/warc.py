"""Web archives of page payloads, written and read as a stream of chunks.

A payload travels as rows of a record identifier, a chunk number and at most one chunk
of bytes, so no Python task ever holds a whole oversized record. The writer puts each
record into its own gzip member; equal payloads are stored once and later records
revisit them. The reader turns archives back into the same chunk rows, each with the
digest of the payload so far.

Every task writes a file under a name of its own and reports it; only reported files
belong to the archive, so a retried task neither spoils nor doubles records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.storage import new_folder, written

CHUNK_BYTES = 1 << 20
#: Payloads smaller than this are stored again instead of being revisited.
LEAST_REVISIT_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
_CHUNKS = ("record_id long, refers_to long, url string, digest string, payload_bytes long, "
           "chunk int, last boolean, data binary")
_READ = ("record_id long, record_type string, refers_to long, url string, declared_digest string, "
         "payload_bytes long, chunk int, last boolean, data binary, digest string")


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per payload chunk, with the record that a repeated payload refers to.

    The record with the smallest id keeps a payload; the others get ``refers_to`` and a
    single chunk without data. A null payload is an empty one. Rows that repeat an id or
    have none become records of their own; those without an id always keep their payload.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    facts = pages.select(F.col("page_id").cast("long").alias("record_id"),
                         F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = (facts.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
                .agg(F.min("record_id").alias("refers_to"), F.max("record_id").alias("latest"))
                .where(F.col("refers_to") < F.col("latest")).drop("latest"))
    revisits = (facts.join(repeated, "digest").where(F.col("record_id") != F.col("refers_to"))
                .select(F.col("record_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    records = (pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"),
                            payload.alias("payload"))
               .withColumn("digest", F.sha2("payload", 256))
               .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
               .join(revisits, (F.col("record_id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
               .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
               .withColumn("chunks", F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / chunk_bytes)).cast("int")))
    return (records.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .select("record_id", "refers_to", "url", "digest", "payload_bytes", "chunk",
                    (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                    F.substring(F.col("payload"), F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data")))


def header(row: dict, length: int) -> bytes:
    """A record's WARC header; an extension field keeps the full payload's size for revisits.

    A page without an id gets a generated record id, which is read back as null.
    """
    revisit = row["refers_to"] is not None
    name = f"uuid:{uuid.uuid4()}" if row["record_id"] is None else f"page:{row['record_id']}"
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:{name}>"),
              ("WARC-Date", DATE), ("WARC-Target-URI", " ".join((row["url"] or "").split())),
              ("WARC-Payload-Digest", f"sha256:{row['digest']}"), ("Payload-Length", row["payload_bytes"])]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", length)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the records as gzipped WARC files into ``folder``; returns their paths, evaluated once."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, member, path = None, None, f"{base}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in (r for i in range(0, batch.num_rows, 16) for r in batch.slice(i, 16).to_pylist()):
                if out is None:
                    out = store.open_output_stream(path, compression=None)
                if row["chunk"] == 0:
                    member = zlib.compressobj(6, zlib.DEFLATED, 31)
                    size = row["payload_bytes"] if row["refers_to"] is None else 0
                    out.write(member.compress(header(row, size)))
                out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    # All chunks of a record sit in one input row's partition, in order, so no shuffle follows.
    return written(chunks.mapInArrow(write, "path string"))


def iter_plain(stream, piece: int = 1 << 16) -> Iterator[bytes]:
    """The uncompressed bytes of a file of gzip members, a bounded piece at a time."""
    member = zlib.decompressobj(31)
    rest = b""
    while True:
        rest = rest or stream.read(piece)
        if not rest:
            return
        plain = member.decompress(rest, piece)
        rest = member.unconsumed_tail
        if plain:
            yield plain
        if member.eof:
            rest, member = member.unused_data, zlib.decompressobj(31)


def iter_records(pieces: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of every record in a stream of WARC bytes."""
    held = bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(len(held) + 1):
                raise ValueError("a WARC header has no end")
        fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        del held[:end + 4]
        left, chunk, digest = int(fields["Content-Length"]), 0, hashlib.sha256()
        number = lambda name: (int(fields[name].removeprefix("<urn:page:").rstrip(">"))
                               if fields.get(name, "").startswith("<urn:page:") else None)
        while True:
            n = min(left, chunk_bytes)
            if not fill(n):
                raise ValueError("a WARC payload is cut short")
            data = bytes(held[:n])
            del held[:n]
            left -= n
            digest.update(data)
            yield {"record_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
                   "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
                   "declared_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                   "payload_bytes": int(fields["Payload-Length"]), "chunk": chunk, "last": left == 0,
                   "data": data, "digest": digest.hexdigest()}
            chunk += 1
            if not left:
                break
        fill(4)
        del held[:4]


def read_archives(files: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of the archives in ``files``; ``digest`` covers the record's payload up to each chunk."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("url", pa.string()), ("declared_digest", pa.string()), ("payload_bytes", pa.int64()),
                            ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary()), ("digest", pa.string())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for row in iter_records(iter_plain(stream), chunk_bytes):
                        rows.append(row)
                        size += len(row["data"]) + 500
                        if size >= 4 * chunk_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # One task a file; Spark would merge the tiny path rows if it could choose.
    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(read, _READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds.

    A response whose payload does not match its declared digest fails the job.
    """
    folder = new_folder(spark, "warc")
    chunks = read_archives(write_archives(payload_chunks(spark.read.parquet(f"{data_dir}/pages.parquet")), folder), folder)
    sound = (F.col("record_type") == "revisit") | (F.col("digest") == F.col("declared_digest"))
    return chunks.where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes",
        F.when(sound, F.col("declared_digest")).otherwise(F.raise_error(F.lit("a payload does not match its digest")))
        .alias("payload_digest"), "record_type", "refers_to")
