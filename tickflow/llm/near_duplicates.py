"""Near-duplicate documents by weighted MinHash, banding and verification.

A document is a weighted set of its five-word shingles. Each shingle starts a
random process, driven by its hash alone, whose arrivals come sooner the more
weight it has and fall on one of 64 registers; the register keeps the shingle
that arrived first. Two documents agree in a register with a probability equal to the
probability Jaccard similarity of their sets. Arrivals later than the time by
which all registers are almost surely taken are never generated.

Documents that agree in all four registers of a band are candidates, and the
similarity of their shingles decides. Equal texts are one document throughout.
Every member of a bucket is first compared with one of them, which joins most.
Only buckets whose members are then still in different groups are compared in
full, in blocks of bounded size that give back links, never pairs to be checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.tables import ROW, read_documents, with_row_keys
from tickflow.llm.words import Words, mix, parts, split_words, windows
from tickflow.session import configure, materialize

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 64
BANDS = 16
#: About as many members of a bucket meet as many others in one task.
BLOCK = 500


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, times it occurs) of every distinct shingle. A text of fewer words is one shingle."""
    hashes = words.hashes()
    found, at = windows(hashes, words.first, SHINGLE)
    text = words.text_of_word()[at]
    lengths = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(lengths == size)
        if len(short):
            own = np.zeros(len(short), dtype=np.uint64)
            for k in range(size):
                own = mix(own + hashes[words.first[short] + k] + np.uint64(size))
            found, text = np.concatenate([found, own]), np.concatenate([text, short])
    _, index, counts = np.unique(found ^ mix(text.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return text[index], found[index], counts


def signatures(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that each register of each text keeps; 0 where a text has none."""
    kept = np.zeros(texts * registers, dtype=np.uint64)
    total = np.bincount(text, weights, minlength=texts)
    until = registers / np.maximum(total, 1e-300) * (np.log(registers) + 3)
    while len(text):
        keys, times, winners = [], [], []
        here, shingle, weight, time, done = text, hashes, weights, np.zeros(len(text)), 0
        while len(here):
            # The next arrivals of every shingle still running: many at once when few are left.
            steps = np.arange(done + 1, done + 1 + min(64, 1 + 16_384 // len(here)), dtype=np.uint64)
            done += len(steps)
            random = mix(shingle[:, None] + steps * np.uint64(0x9E3779B97F4A7C15))
            waits = -np.log1p(-((random >> np.uint64(11)) / float(1 << 53))) / weight[:, None]
            arrivals = time[:, None] + np.cumsum(waits, axis=1)
            soon = arrivals <= until[here][:, None]
            keys.append(((here * registers)[:, None] + (random % np.uint64(registers)).astype(np.int64))[soon])
            times.append(arrivals[soon])
            winners.append(np.repeat(shingle, soon.sum(axis=1)))
            on = soon[:, -1]
            here, shingle, weight, time = here[on], shingle[on], weight[on], arrivals[on, -1]
        key, time, winner = np.concatenate(keys), np.concatenate(times), np.concatenate(winners)
        first = np.full(texts * registers, np.inf)
        np.minimum.at(first, key, time)
        best = time == first[key]
        kept[key[best]] = winner[best]
        # A text with an empty register starts again with twice the time; its other registers come out the same.
        again = np.isinf(first.reshape(texts, registers)).any(axis=1)[text]
        text, hashes, weights = text[again], hashes[again], weights[again]
        until *= 2
    return kept.reshape(texts, registers)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, two hashes of the sequence of words, hashes of the bands) of each text; the hashes are null without a word."""
    for batch in batches:
        for part in parts(batch, "text"):
            words = split_words(part.column("text"))
            some = np.flatnonzero(np.diff(words.first))
            text, hashes, counts = _shingles(words)
            kept = signatures(text, hashes, 1 + np.log(counts), words.texts)[some].reshape(len(some), BANDS, REGISTERS // BANDS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
            for k in range(kept.shape[2]):
                bands = mix(bands + kept[:, :, k])
            place = np.arange(len(words.start)) - np.repeat(words.first[:-1], np.diff(words.first))
            each = words.hashes()
            whole = [np.add.reduceat(mix(each + mix(place.astype(np.uint64) + np.uint64(salt))), words.first[some]) if len(some) else each for salt in (1, 1 << 40)]
            place = np.full(part.num_rows, -1)
            place[some] = np.arange(len(some))
            found = [*(pa.array(w.astype(np.int64)) for w in whole),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().astype(np.int64)))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *(c.take(pa.array(place, mask=place < 0)) for c in found)], ["id", "text_a", "text_b", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, sorted 32-bit hashes of the distinct shingles)."""
    for batch in batches:
        for part in parts(batch, "text"):
            text, hashes, _ = _shingles(split_words(part.column("text")))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((short, text))
            cuts = np.searchsorted(text[order], np.arange(part.num_rows + 1))
            short = short[order]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["id", "shingles"])


def _similar(similarity: float):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.zeros(batch.num_rows, dtype=bool)
            for k, (one, other) in enumerate(zip(batch.column("one"), batch.column("other"))):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (one, other))
                if min(len(x), len(y)) >= similarity * max(len(x), len(y)):
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    flags[k] = common >= similarity * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(flags)) for c in ("a", "b")], ["a", "b"])
    return similar


def _similar_within(similarity: float):
    def similar(table: pa.Table) -> pa.Table:
        """Links between members of different groups; one to each group that a member has links to."""
        ids, group = (table.column(c).to_numpy() for c in ("rep", "class"))
        sets = [np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in table.column("shingles").combine_chunks()]
        sizes = np.array([len(x) for x in sets])
        names, place = np.unique(np.concatenate(sets), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(sizes)])
        groups, counts = np.unique(group, return_counts=True)
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(group != groups[counts.argmax()]):  # members of the largest group are met by all others
            own = np.zeros(len(names), dtype=bool)
            own[place[first[k] : first[k + 1]]] = True
            common = np.add.reduceat(own[place], first[:-1], dtype=np.int64)
            hits = np.flatnonzero((common >= similarity * (sizes + sizes[k] - common)) & (group != group[k]))
            found += [(int(ids[k]), int(ids[hits[at]])) for at in np.unique(group[hits], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return similar


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, class_id) of every row: the smallest id among the documents it is linked to, directly or through others.

    Documents are linked if the Jaccard similarity of their distinct five-word
    shingles is at least ``similarity``. Texts of fewer words are linked only if all
    words are equal. A null text and one without words are a class of their own; a null
    id gets a null class. Ids must be integers; rows with equal ids are judged one by one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(texts.mapInArrow(_sketch, "id long, text_a long, text_b long, bands array<long>"))
    worded = sketched.where("id is not null and text_a is not null")
    distinct = worded.groupBy("text_a", "text_b").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    buckets = distinct.select("rep", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket"))
    links = None
    if not members.isEmpty():
        needed = members.select(F.col("rep").alias("id")).distinct()
        sets = materialize(texts.join(needed, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles binary")
                           .groupBy("id").agg(F.min("shingles").alias("shingles")))
        heads = members.groupBy("bucket").agg(F.min("rep").alias("b"))
        pairs = members.join(heads, "bucket").where("rep != b").select(F.col("rep").alias("a"), "b").distinct()
        links = connected_components(
            pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b")
            .mapInArrow(_similar(similarity), "a long, b long"))
        classed = (members.join(links.select(F.col("a").alias("rep"), F.col("b").alias("to")), "rep", "left")
                   .select("bucket", "rep", F.coalesce("to", "rep").alias("class")))
        # A bucket of two has had its only comparison.
        mixed = (classed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
                 .where("n > 2 and low != high").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
        own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
        blocks = (classed.join(mixed, "bucket").select("bucket", "rep", "class", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                  .join(sets.withColumnRenamed("id", "rep"), "rep")
                  .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "rep", "class", "shingles"))
        links = connected_components(links.unionByName(blocks.groupBy("bucket", "i", "j").applyInArrow(_similar_within(similarity), "a long, b long")))
    classes = distinct.select("text_a", "text_b", "rep")
    classes = classes.withColumn("class_id", F.col("rep")) if links is None else (
        classes.join(links.select(F.col("a").alias("rep"), F.col("b").alias("to")), "rep", "left").withColumn("class_id", F.coalesce("to", "rep")))
    known = worded.select("id", "text_a", "text_b").join(classes, ["text_a", "text_b"]).select("id", "class_id")
    plain = sketched.where("id is null or text_a is null").select("id", F.col("id").alias("class_id"))
    return known.unionByName(plain).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of each class, that with the smallest id, with all columns. A null id comes after all others."""
    rows = with_row_keys(docs)
    classes = near_duplicates(rows, ROW, **options)
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))
    kept = rows.select(ROW, place.alias("place")).join(classes, ROW).groupBy("class_id").agg(F.min("place").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(ROW)), ROW, "left_semi").select(docs.columns)


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_documents(configure(spark), data_dir))
