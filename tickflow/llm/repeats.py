"""Removal of passages that an earlier document already has.

A window is 50 consecutive words of one document. A word goes if a window
that covers it has a word sequence that also starts in a document with a
smaller id. Comparing all windows of a corpus with each other would shuffle
every one of them with its document, so the search works in two steps:

1. *Anchors.* Every document is cut into non-overlapping blocks of half a
   window. Any repeated window holds at least one whole block of the document
   it is in, so a window can only repeat if a block of one document meets a
   rolling half-window of another. Texts are grouped into chunks; a chunk sends
   the distinct hashes of its rolling half-windows, with those that are blocks
   marked, to the hashes' buckets, and gets back one bit for each.
2. *Extension.* Around the hits, every full window is hashed with 64 bits. Its
   bucket knows the smallest document id that has it, and again answers with one
   bit. Consecutive repeated windows add up to the maximal exact repeat.

A passage that a large part of the corpus shares is one hash per chunk, never
one row per document or pair. Texts are shuffled once and reused.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read_documents
from tickflow.llm.words import parts, split_words, text_buffers, windows
from tickflow.session import configure

WINDOW = 50
CHUNK_BYTES = 8 << 20
BUCKET_CODES = 3_000_000

_LAST = np.iinfo(np.int64).max
_SENT = "bucket long, chunk long, step int, codes binary, owners binary"
_MARKS = "chunk long, step int, bucket long, bits binary"


class _Chunk:
    """All texts of one chunk in id order, with the hashes of their words."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        hashes, lengths = [], []
        for part in parts(self.table, "text"):
            words = split_words(part.column("text"))
            hashes.append(words.hashes())
            lengths.append(np.diff(words.first))
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.uint64)
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]) if lengths else np.zeros(1, dtype=np.int64)
        self.ids = self.table.column("id").to_numpy()

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The ids of the documents that hold the words at these positions."""
        return self.ids[np.searchsorted(self.first, at, side="right") - 1]


def _bits(marks: pa.Table, step: int, bucket: np.ndarray) -> np.ndarray:
    """The answers of one step for the codes sent, which lie in the order of ``bucket``."""
    found = np.zeros(len(bucket), dtype=bool)
    for row in marks.to_pylist():
        if row["step"] == step:
            a, b = np.searchsorted(bucket, [row["bucket"], row["bucket"] + 1])
            found[a:b] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), count=b - a)
    return found


class _Anchors:
    """Distinct half-window hashes of a chunk as 30-bit codes within buckets, flagged if a block or repeated."""

    def __init__(self, chunk: _Chunk, window: int, buckets: int):
        half = window // 2
        hashes, self.at = windows(chunk.hashes, chunk.first, half)
        keys = ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(30)) | (hashes & np.uint64((1 << 30) - 1))
        distinct, self.inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.bucket = (distinct >> np.uint64(30)).astype(np.int64)
        into = self.at - chunk.first[np.searchsorted(chunk.first, self.at, side="right") - 1]
        block = np.zeros(len(distinct), dtype=np.uint32)
        block[self.inverse[into % half == 0]] = 2
        self.codes = ((distinct & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2)) | block | (counts > 1)


class _Repeats:
    """Distinct windows of a chunk around the anchors that hit, each with the smallest id that has it here."""

    def __init__(self, chunk: _Chunk, anchors: _Anchors, marks: pa.Table, window: int, buckets: int):
        hit = anchors.at[_bits(marks, 1, anchors.bucket)[anchors.inverse]]
        near = np.zeros(len(chunk.hashes) + 1, dtype=np.int32)
        np.add.at(near, hit + 1, 1)
        before = np.cumsum(near)  # hits that start before a position
        hashes, at = windows(chunk.hashes, chunk.first, window)
        some = before[at + window - window // 2 + 1] > before[at] if len(at) else np.zeros(0, dtype=bool)
        hashes, self.at = hashes[some], at[some]
        _, seen, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.lexsort((seen, (hashes[seen] >> np.uint64(32)) % np.uint64(buckets)))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.inverse = rank[inverse]
        self.codes = hashes[seen[order]]
        self.bucket = ((self.codes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        self.owners = chunk.owner(self.at[seen[order]])


def _sent(chunk: int, step: int, bucket: np.ndarray, codes: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, dtype=np.int64)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "bucket": pa.array([int(bucket[a]) for a, _ in spans], pa.int64()),
        "chunk": pa.array([chunk] * len(spans), pa.int64()),
        "step": pa.array([step] * len(spans), pa.int32()),
        "codes": pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()),
        "owners": pa.array([None if owners is None else owners[a:b].tobytes() for a, b in spans], pa.binary()),
    })


def _answer(table: pa.Table) -> pa.Table:
    """Which codes of a bucket count as found, as one bit for each code of each chunk."""
    rows = table.to_pylist()
    step = rows[0]["step"]
    codes = [np.frombuffer(r["codes"], dtype=np.uint32 if step == 1 else np.uint64) for r in rows]
    every = np.concatenate(codes)
    if step == 1:
        distinct, inverse, counts = np.unique(every >> np.uint32(2), return_inverse=True, return_counts=True)
        block, many = np.zeros(len(distinct), dtype=bool), counts > 1
        block[inverse[(every & 2) > 0]] = True
        many[inverse[(every & 1) > 0]] = True
        found = (block & many)[inverse]
    else:
        owners = np.concatenate([np.frombuffer(r["owners"], dtype=np.int64) for r in rows])
        order = np.lexsort((owners, every))
        new = np.diff(every[order], prepend=~every[order[:1]]) != 0
        smallest = owners[order[new]][np.cumsum(new) - 1]
        found = np.empty(len(every), dtype=bool)
        found[order] = smallest < owners[order]
    ends = np.cumsum([len(c) for c in codes])
    answers = [(r["chunk"], found[e - len(c) : e]) for r, c, e in zip(rows, codes, ends)]
    answers = [(chunk, np.packbits(bits).tobytes()) for chunk, bits in answers if bits.any()]
    return pa.table({
        "chunk": pa.array([c for c, _ in answers], pa.int64()),
        "step": pa.array([step] * len(answers), pa.int32()),
        "bucket": pa.array([rows[0]["bucket"]] * len(answers), pa.int64()),
        "bits": pa.array([b for _, b in answers], pa.binary()),
    })


def _keep(table: pa.Table, keep: np.ndarray, first: np.ndarray) -> pa.Array:
    """The texts with their kept words joined by one blank; the flags are for all words of the table."""
    out, done = [], 0
    for part in parts(table, "text"):
        words = split_words(part.column("text"))
        flags = keep[first[done] : first[done + part.num_rows]]
        done += part.num_rows
        size = len(words.data)
        text = words.text_of_word()[flags]
        start, end = words.start[flags], words.end[flags]
        # A kept word takes the separator after it along, unless it is the last one of its text.
        end = end + (np.diff(text, append=-1) == 0)
        edge = np.zeros(size + 1, dtype=np.int8)
        edge[start] += 1
        np.subtract.at(edge, end, 1)
        kept = np.cumsum(edge[:size], dtype=np.int8).astype(bool)
        data = words.data.copy()
        gap = np.ones(size, dtype=bool)
        inner = np.zeros(size + 1, dtype=np.int8)
        inner[words.start] += 1
        np.subtract.at(inner, words.end, 1)
        gap[np.cumsum(inner[:size], dtype=np.int8) > 0] = False
        data[gap] = 0x20
        _, offsets = text_buffers(part.column("text"))
        lengths = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int64)
        out.append(pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(lengths.tobytes()), pa.py_buffer(data[kept].tobytes())]).cast(pa.string()))
    return pa.chunked_array(out, pa.string())


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   chunk_bytes: int = CHUNK_BYTES, bucket_codes: int = BUCKET_CODES) -> DataFrame:
    """Each document without the passages that a document with a smaller id has too.

    Returns (id, text, n_words, n_removed): ``text`` is the kept words joined by
    single blanks, the counts are of words before and of words removed. ``window``
    must be even. A null text counts as empty; a null id counts as larger than every other, and
    rows with equal ids never remove each other's words. Other columns are ignored.

    ``chunk_bytes`` of text and ``bucket_codes`` hashes are what a task holds at a
    time; larger values make fewer, longer shuffle rows on very large corpora.
    """
    if window % 2:
        raise ValueError("window must be even")
    docs = docs.select(F.col(id_col).cast("long").alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = size // chunk_bytes + 1, size // (4 * bucket_codes) + 1
    texts = (docs.withColumn("id", F.coalesce("given", F.lit(int(_LAST))))
             .withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))).groupBy("chunk")

    def anchors(table: pa.Table) -> pa.Table:
        sent = _Anchors(_Chunk(table), window, buckets)
        return _sent(table.column("chunk")[0].as_py(), 1, sent.bucket, sent.codes)

    def extend(table: pa.Table, marks: pa.Table) -> pa.Table:
        if not table.num_rows or not marks.num_rows:
            return _sent(0, 2, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))
        chunk = _Chunk(table)
        sent = _Repeats(chunk, _Anchors(chunk, window, buckets), marks, window, buckets)
        return _sent(table.column("chunk")[0].as_py(), 2, sent.bucket, sent.codes, sent.owners)

    def remove(table: pa.Table, marks: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        keep = np.ones(len(chunk.hashes), dtype=bool)
        if marks.num_rows:
            found = _Repeats(chunk, _Anchors(chunk, window, buckets), marks, window, buckets)
            gone = _bits(marks, 2, found.bucket)[found.inverse] | (chunk.owner(found.at) > found.owners[found.inverse])
            edge = np.zeros(len(keep) + 1, dtype=np.int32)
            edge[found.at[gone]] += 1
            edge[found.at[gone] + window] -= 1
            keep = np.cumsum(edge[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~keep)])
        return pa.table({"id": chunk.table.column("given"), "text": _keep(chunk.table, keep, chunk.first),
                         "n_words": np.diff(chunk.first), "n_removed": np.diff(removed[chunk.first])})

    hits = texts.applyInArrow(anchors, _SENT).groupBy("bucket").applyInArrow(_answer, _MARKS)
    repeats = texts.cogroup(hits.groupBy("chunk")).applyInArrow(extend, _SENT).groupBy("bucket").applyInArrow(_answer, _MARKS)
    return (texts.cogroup(hits.unionByName(repeats).groupBy("chunk"))
            .applyInArrow(remove, "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, words that repeat a passage of an earlier one, and the SHA-256 of the rest."""
    out = remove_repeats(read_documents(configure(spark), data_dir))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
