"""Removal of lines that another document already has, kept up as documents come and go.

Menus, notices and footers repeat line by line across a corpus. A line's key is its text
without blanks at its ends and in lower case; of all documents that share a key, the one
with the smallest id keeps its lines. ``LineIndex`` stores what that takes:

* *references*: which document has which key, how often added and removed, exactly;
* *filters*: one cuckoo filter for each shard of the keys, with every key that some document has.

Most lines occur once. When documents are added, the filters tell which of their keys
may be known, and only for those and for keys that repeat among the new documents are the
references read. When documents are removed, their references are cancelled and keys that nobody
has leave the filters. Either way the result is the lines whose state may have changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.cuckoo import CuckooFilter
from tickflow.llm.tables import read_documents
from tickflow.llm.words import LOWER, Words, mix, parts, text_buffers
from tickflow.session import configure, materialize, scratch_dir
from tickflow.sources.store import Store

SHORTEST = 10
#: About as many keys make a shard when an index is begun.
SHARD_KEYS = 1_000_000
#: Stands for a null id, which comes after all others.
_LAST = np.iinfo(np.int64).max

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_REFERENCES, _FILTERS = "line_references", "line_filters"


@dataclass
class Lines:
    """The lines of several texts: the hash of each one's key, whether it is long enough to count, and each text's first line."""

    keys: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shortest: int) -> "Lines":
        data, offsets = text_buffers(column)
        ends = np.flatnonzero(data == 0x0A)
        start = np.sort(np.concatenate([offsets[:-1], ends + 1]))
        end = np.sort(np.concatenate([ends, offsets[1:]]))
        first = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(ends, offsets)))])
        solid = np.flatnonzero(~_BLANK[data])
        a, b = np.searchsorted(solid, start), np.searchsorted(solid, end)
        some = b > a
        start, end = np.where(some, np.append(solid, 0)[a], start), np.where(some, solid[b - 1] + 1 if len(solid) else start, start)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        return cls(Words(LOWER[data], start, end, first).hashes().astype(np.int64), points[end] - points[start] >= shortest, first)

    def text_of_line(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _references(docs: DataFrame, shortest: int) -> DataFrame:
    """(key, doc) of every key of every text (doc, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                lines = Lines.of(part.column("text"), shortest)
                text, keys = lines.text_of_line()[lines.counts], lines.keys[lines.counts]
                _, one = np.unique(keys.astype(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys[one]), part.column("doc").take(pa.array(text[one]))], ["key", "doc"])

    return docs.mapInArrow(find, "key long, doc long")


def _named(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("doc")


_UPDATED = "shard long, key long, filter binary, rows long"


def _updated(change) -> DataFrame:
    """A function that changes the filter of one shard by its keys; returns the filter and the keys that ``change`` names."""

    def update(keys: pa.Table, filters: pa.Table) -> pa.Table:
        shard = filters.column("shard")[0]
        found = keys.column("key").to_numpy()
        data, rows = (filters.column(name)[0].as_py() for name in ("filter", "rows"))
        own = CuckooFilter.sized(2 * len(found)) if data is None else CuckooFilter.loads(data, rows)
        named = change(own, found, keys.column("flag").to_numpy(zero_copy_only=False).astype(bool))
        data, rows = own.dumps()
        return pa.table({"shard": pa.array([shard.as_py()] * (len(named) + 1), pa.int64()), "key": pa.array([None, *named.tolist()], pa.int64()),
                         "filter": pa.array([data] + [None] * len(named), pa.binary()), "rows": pa.array([rows] + [None] * len(named), pa.int64())})

    return update


def _added(own: CuckooFilter, keys: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    known = own.has(keys)
    own.add(keys[~known])
    return keys[known | repeats]


def _removed(own: CuckooFilter, keys: np.ndarray, gone: np.ndarray) -> np.ndarray:
    own.remove(keys[gone])
    return keys[:0]


class LineIndex:
    """Which documents have which lines, stored in a folder that driver and executors share."""

    def __init__(self, spark: SparkSession, folder: str, shortest: int = SHORTEST, shard_keys: int = SHARD_KEYS):
        self.store, self.shortest, self.shard_keys = Store(configure(spark), folder), shortest, shard_keys

    def _change_filters(self, keys: DataFrame, change) -> DataFrame:
        """Bring the filters up to date with (key, flag); returns the keys that ``change`` names."""
        filters = self.store.read(_FILTERS, self.store.spark.createDataFrame([], "shard long, filter binary, rows long").schema)
        shards = filters.count() or keys.count() // self.shard_keys + 1
        sharded = keys.withColumn("shard", F.pmod("key", F.lit(shards)))
        if not self.store.exists(_FILTERS):
            filters = self.store.spark.range(shards).selectExpr("id as shard", "cast(null as binary) as filter", "cast(null as long) as rows")
        out = materialize(sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_updated(change), _UPDATED))
        self.store.replace(_FILTERS, out.where("key is null").select("shard", "filter", "rows"))
        return out.where("key is not null").select("key")

    def references(self) -> DataFrame:
        """(key, doc, change) of everything that was added (1) and removed (-1)."""
        return self.store.read(_REFERENCES, self.store.spark.createDataFrame([], "key long, doc long, change long").schema)

    def _state(self, keys: DataFrame | None = None) -> DataFrame:
        """(doc, key, dropped) of the current references, or of those to the given keys."""
        references = self.references()
        if keys is not None:
            references = references.join(keys, "key", "left_semi")
        current = materialize(references.groupBy("key", "doc").agg(F.sum("change").alias("n")).where("n > 0").select("key", "doc"))
        # Both sides are read from storage, so Spark can split a key that very many documents have.
        owners = materialize(current.groupBy("key").agg(F.min("doc").alias("owner")))
        return current.join(owners, "key").select("doc", "key", (F.col("doc") != F.col("owner")).alias("dropped"))

    def add(self, docs: DataFrame, load: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add documents under the name ``load``; returns (doc, key, dropped) of all lines whose keys several documents may have.

        A load that broke off is repeated under the same name and then counts once.
        """
        texts = docs.select(_named(id_col), F.col(text_col).alias("text"))
        self.store.append(_REFERENCES, _references(texts, self.shortest).withColumn("change", F.lit(1).cast("long")), load)
        new = self.store.read_batch(_REFERENCES, load)
        keys = new.groupBy("key").agg((F.min("doc") != F.max("doc")).alias("flag"))
        return self._state(self._change_filters(keys, _added))

    def remove(self, ids: DataFrame, load: str, id_col: str = "doc_id") -> DataFrame:
        """Remove documents by id; returns (doc, key, dropped) of the lines that others have in common with them."""
        gone = ids.select(_named(id_col)).distinct()
        if not self.store.has_batch(_REFERENCES, load):
            counts = self.references().join(gone, "doc", "left_semi").groupBy("key", "doc").agg((-F.sum("change")).alias("change"))
            self.store.append(_REFERENCES, materialize(counts.where("change < 0")), load)
        keys = materialize(self.store.read_batch(_REFERENCES, load).select("key").distinct())
        state = materialize(self._state(keys))
        left = state.select("key").distinct().withColumn("left", F.lit(True))
        self._change_filters(keys.join(left, "key", "left").select("key", F.col("left").isNull().alias("flag")), _removed)
        return state

    def dropped(self) -> DataFrame:
        """(doc, key) of all lines that their documents lose at present."""
        return self._state().where("dropped").select("doc", "key")


def drop_lines(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The documents without the lines whose (doc, key) are given: (id, text, n_lines, n_dropped)."""
    keys = dropped.groupBy("doc").agg(F.collect_set("key").alias("keys"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), _named(id_col), F.coalesce(text_col, F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                lines = Lines.of(part.column("text"), shortest)
                own = lambda keys, text: keys.astype(np.uint64) ^ mix(text.astype(np.uint64) + np.uint64(1))
                lists = part.column("keys")
                gone = own(lists.flatten().to_numpy(), np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy()))
                text = lines.text_of_line()
                drop = lines.counts & np.isin(own(lines.keys, text), gone)
                out = part.column("text").to_pylist()
                for k in np.unique(text[drop]):
                    keep = ~drop[lines.first[k] : lines.first[k + 1]]
                    out[k] = "\n".join([line for line, kept in zip(out[k].split("\n"), keep) if kept])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(out, pa.string()), pa.array(np.diff(lines.first)), pa.array(np.bincount(text[drop], minlength=part.num_rows))],
                    ["id", "text", "n_lines", "n_dropped"])

    return (texts.join(keys, "doc", "left").select("id", "text", "keys")
            .mapInArrow(cut, "id long, text string, n_lines long, n_dropped long").withColumnRenamed("id", id_col))


def drop_repeated_lines(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                        shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Each document without the lines that a document with a smaller id has: (id, text, n_lines, n_dropped).

    Lines end at \\n only. Lines whose key has fewer than ``shortest`` characters
    always stay, as do repeats inside a document that keeps the line. A null text is one empty line. Rows
    with equal ids are one document, as are all rows with a null id, which comes last. Other
    columns are ignored. ``folder`` keeps the index for later loads; without one it
    lies in the checkpoint folder.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, folder or scratch_dir(spark, "lines"), shortest, shard_keys)
    dropped = index.add(docs, "first", id_col, text_col).where("dropped")
    return drop_lines(docs, dropped, id_col, text_col, shortest)


def repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, lines that an earlier document has, and the SHA-256 of the rest."""
    out = drop_repeated_lines(read_documents(configure(spark), data_dir))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
