"""Web archives (WARC) written in shards, and read back.

Pages are ordered by id, cut into shards of about equal size and written by one
task each, which starts a new file whenever the current one is large enough when
compressed. The cuts come from a sample chosen by hash, not by chance, so the
same pages always give the same files, byte by byte.

A task writes under a temporary name of its own. Once all tasks are done, a
manifest of the files that count is stored, these are renamed, and the manifest
is stored beside them, which commits the archive: files of lost or repeated tasks are not in
it, and readers go by the manifest alone.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read
from tickflow.session import configure, materialize, scratch_dir

#: Equal payloads of at least so many bytes are stored once.
LEAST_REVISIT = 1000
SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
SAMPLES_PER_SHARD = 16

_FILES = "name string, path string, records long, bytes long, sha256 string"
_RECORDS = "id long, uri string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder name as Spark writes it, and the folder's path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def _record_id(key: int | None, digest: str, number: int = 0) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{key} {digest} {number}'.encode()).digest()[:16], version=5)}>"


def _base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def _record(kind: str, record_id: str, date: str, block: bytes, **headers: object) -> bytes:
    """One record as a gzip member of its own, with fresh length and digest."""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
             f"WARC-Block-Digest: sha1:{_base32(hashlib.sha1(block).hexdigest())}", f"Content-Length: {len(block)}",
             *(f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None)]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n") + pack.flush()


class _Files:
    """The files of one shard, one after the other."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        (self.store, self.path), self.shard, self.file_bytes, self.date = _store(folder), shard, file_bytes, date
        self.done: list[dict] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.at = f"{self.path}/{self.name}.{uuid.uuid4().hex}"
            self.out, self.hash, self.size, self.records = self.store.open_output_stream(self.at, compression=None), hashlib.sha256(), 0, -1
            self.add(_record("warcinfo", _record_id(self.shard, self.name), self.date, b"format: WARC File Format 1.1\r\n",
                             WARC_Filename=self.name, Content_Type="application/warc-fields"))
        self.out.write(record)
        self.hash.update(record)
        self.size += len(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append({"name": self.name, "path": self.at, "records": self.records, "bytes": self.size, "sha256": self.hash.hexdigest()})
            self.out = None


def _http(size: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()


def _writer(folder: str, file_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, last, number, refers_to = None, None, 0, None
        for batch in batches:
            for row in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
                if files is None or files.shard != row["shard"]:
                    if files is not None:
                        files.close()
                        yield pa.RecordBatch.from_pylist(files.done, _manifest_schema())
                    files = _Files(folder, row["shard"], file_bytes, date)
                if last != (row["id"], row["digest"]):
                    last, number, refers_to = (row["id"], row["digest"]), 0, None
                if row["refers_to"] is not None:  # what was decided about the page that comes next
                    refers_to = row["refers_to"]
                    continue
                body = row["payload"].encode()
                digest = hashlib.sha1(body).hexdigest()
                common = {"WARC_Target_URI": None if row["uri"] is None else row["uri"].replace("\r", "%0D").replace("\n", "%0A"), "WARC_Payload_Digest": f"sha1:{_base32(digest)}",
                          "Content_Type": "application/http;msgtype=response", "Page_Key": row["id"]}
                if refers_to is None:
                    files.add(_record("response", _record_id(row["id"], digest, number), date, _http(len(body)) + body, **common))
                else:
                    files.add(_record("revisit", _record_id(row["id"], digest, number), date, _http(len(body)), **common,
                                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                      WARC_Refers_To=_record_id(refers_to, digest), Refers_To_Page_Key=refers_to))
                number += 1
        if files is not None:
            files.close()
            yield pa.RecordBatch.from_pylist(files.done, _manifest_schema())
    return write


def _manifest_schema() -> pa.Schema:
    return pa.schema([("name", pa.string()), ("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])


def _renamer(folder: str):
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                final = f"{path}/{row['name']}"
                if store.get_file_info(row["path"]).type == fs.FileType.File:  # else an earlier attempt has renamed it
                    store.move(row["path"], final)
                if store.get_file_info(final).size != row["bytes"]:
                    raise OSError(f"{final} is not the file that was written")
                row["path"] = final
            yield pa.RecordBatch.from_pylist(rows, _manifest_schema())
    return rename


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", date: str = "2026-01-01T00:00:00Z",
                   least_revisit: int = LEAST_REVISIT, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page into a new folder on storage that all executors share; returns the manifest.

    Payloads are UTF-8, a null one is empty. Of pages with equal payloads of at least
    ``least_revisit`` bytes, the one with the largest id is stored as a response
    and the others as revisits of it; rows that repeat its id are responses too. A null id
    comes first and is never referred to. Other columns are ignored.

    With more data, raise ``shard_bytes``: a few ids per shard pass through the
    driver to set the cuts.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).alias("uri"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    facts = materialize(pages.select("id", F.octet_length("payload").cast("long").alias("size"), F.sha1(F.encode("payload", "UTF-8")).alias("digest")))
    total = facts.agg(F.sum("size"), F.count("*")).first()
    shards = (total[0] or 0) // shard_bytes + 1
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("cut")), 11) / F.lit(float(1 << 53))
    sample = facts.where(F.col("id").isNotNull() & (draw < SAMPLES_PER_SHARD * shards / max(1, total[1]))).select("id", "size").toPandas().sort_values(["id", "size"])
    sizes = sample["size"].cumsum().to_numpy()
    cuts = np.unique(sample["id"].to_numpy()[np.searchsorted(sizes, sizes[-1] * np.arange(1, shards) / shards)]) if len(sizes) else np.zeros(0, dtype=np.int64)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids.fillna(0).astype("int64"), side="right")).astype("int32"))

    stored = facts.where(F.col("size") >= least_revisit)
    shared = stored.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored.join(shared, "digest").where("id is null or id != refers_to").where("refers_to is not null").select("id", "digest", "refers_to").distinct()
    none = F.lit(None).cast("string")
    # What was decided about a page travels as a row just before it, so payloads are shuffled only once.
    rows = (pages.select("id", F.sha1(F.encode("payload", "UTF-8")).alias("digest"), F.lit(None).cast("long").alias("refers_to"), "uri", "payload")
            .unionByName(revisits.select("id", "digest", "refers_to", none.alias("uri"), none.alias("payload"))))
    run = f"{folder}/_temporary/{uuid.uuid4().hex}"
    store, path = _store(run)
    store.create_dir(path)
    (rows.withColumn("shard", shard_of("id")).repartitionById(len(cuts) + 1, "shard")
     .sortWithinPartitions("shard", "id", "digest", F.col("refers_to").asc_nulls_last(), "uri")
     .mapInArrow(_writer(run, file_bytes, date), _FILES).write.parquet(f"{run}/manifest"))
    spark.read.parquet(f"{run}/manifest").mapInArrow(_renamer(folder), _FILES).write.parquet(f"{folder}/manifest")
    store.delete_dir(path)  # made above by this run
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The records of a file, one gzip member at a time."""
    data, unpack, out = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(size)):
        out.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(out)
            unpack, out = zlib.decompressobj(31), []


def _parsed(record: bytes) -> dict | None:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] == "warcinfo":
        return None
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if fields["WARC-Block-Digest"] != f"sha1:{_base32(hashlib.sha1(block).hexdigest())}" or kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise OSError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"id": number("Page-Key"), "uri": fields.get("WARC-Target-URI"), "record_type": kind, "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "refers_to": number("Refers-To-Page-Key"), "payload": payload if kind == "response" else None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("id", pa.int64()), ("uri", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, at = _store(path)
            rows, size = [], 0
            with store.open_input_stream(at, compression=None) as stream:
                for record in _members(stream):
                    if (row := _parsed(record)) is not None:
                        rows.append(row)
                        size += len(record)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in a folder's manifest, digests checked.

    Returns (id, uri, record_type, payload_bytes, payload_digest, refers_to,
    payload); the payload of a revisit is null, its length and digest are those of the full payload.
    """
    files = spark.read.parquet(f"{folder}/manifest").select("path")
    return files.repartition(max(1, min(files.count(), 10_000)), "path").mapInArrow(_read, _RECORDS)


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and report what the archives hold for each."""
    folder = scratch_dir(configure(spark), "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")
