"""Sampling documents so that they come to resemble a target set of texts.

Words and runs of words are hashed into a fixed number of buckets. The counts of
each bucket in the corpus and in the target texts give its gain, the logarithm of how much
more frequent it is in the target, and a document's weight is the mean gain
of its features: one array lookup for each. Adding random noise of the Gumbel distribution to the weights and taking
the highest sums draws documents without replacement, with odds that grow with
their weight. The noise comes from a hash of the id, so a second run draws the same.

The draw needs the score of the last document taken. A quantile sketch gives a
bracket around it; the rows above and inside the bracket are counted exactly, the
bracket is widened if the place sought is not in it, and only the rows inside are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import read, read_documents
from tickflow.llm.words import LOWER, Words, parts, split_words
from tickflow.operators.ordering import with_position
from tickflow.session import configure, materialize

BUCKETS = 10_000
LONGEST_RUN = 1
FEWEST_WORDS = 20
PERCENT = 10
SEED = 2024
#: The sketch is off by at most one row in so many.
ACCURACY = 10_000

# Words are made of digits, letters from a to z and all characters beyond ASCII.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & np.uint32(1), _CRC >> np.uint32(1) ^ np.uint32(0xEDB88320), _CRC >> np.uint32(1))
#: Longer words are left to zlib, one by one.
_SHORT = 48


def _continued(sums: np.ndarray, words: Words, at: np.ndarray) -> np.ndarray:
    """CRC-32 sums carried on over the bytes of the words ``at``, all words at once, byte by byte."""
    start, length = words.start[at], (words.end - words.start)[at]
    order = np.argsort(-length, kind="stable")
    start, falling = start[order], -length[order]
    state = ~sums[order]
    for k in range(min(_SHORT, int(-falling[0])) if len(order) else 0):
        some = np.searchsorted(falling, -k, side="left")  # words longer than k
        state[:some] = _CRC[(state[:some] ^ words.data[start[:some] + k]) & np.uint32(255)] ^ state[:some] >> np.uint32(8)
    state = ~state
    for k in range(np.searchsorted(falling, -_SHORT, side="left")):
        state[k] = zlib.crc32(words.data[start[k] + _SHORT : start[k] - falling[k]].tobytes(), int(state[k]))
    out = np.empty_like(state)
    out[order] = state
    return out


def features(column: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, Words]:
    """(text, bucket) of every run of 1 to ``longest_run`` words, and the words themselves."""
    words = split_words(column, _BETWEEN, LOWER)
    text = words.text_of_word()
    at = np.arange(len(text))
    sums = _continued(np.zeros(len(at), dtype=np.uint32), words, at)
    texts, found = [text], [sums]
    for size in range(2, longest_run + 1):
        on = at + size - 1 < words.first[1:][text[at]]
        at, sums = at[on], ~sums[on]
        sums = ~(_CRC[(sums ^ np.uint32(0x20)) & np.uint32(255)] ^ sums >> np.uint32(8))
        sums = _continued(sums, words, at + size - 1)
        texts.append(text[at])
        found.append(sums)
    return np.concatenate(texts), np.concatenate(found).astype(np.int64) % buckets, words


def bucket_counts(texts: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts in column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in parts(batch, "text"):
                counts += np.bincount(features(part.column("text"), longest_run, buckets)[1], minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "count"])

    found = texts.mapInArrow(count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("count").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its frequency in the target over that in the corpus, rounded down."""
    n = len(corpus)
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest_run: int = LONGEST_RUN,
                    seed: int = SEED) -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row; ``score`` is the weight plus the noise of the id."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            for part in parts(batch, "text"):
                text, bucket, words = features(part.column("text"), longest_run, len(gains))
                count = np.bincount(text, minlength=part.num_rows)
                total = np.bincount(text, gains[bucket], minlength=part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(words.first)), pa.array(count), pa.array(total // np.maximum(count, 1))],
                    ["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def _cutoff(scored: DataFrame, rows: int, wanted: int, accuracy: int) -> tuple[int, object]:
    """(score, id) of row number ``wanted`` by falling score, then rising id."""
    margin = 2 / accuracy
    while True:
        place = 1 - wanted / rows
        ends = [F.lit(max(0.0, place - margin)), F.lit(min(1.0, place + margin))]
        low, high = scored.agg(F.percentile_approx("score", F.array(*ends), accuracy)).first()[0]
        low, high = (low if place > margin else None), (high if place + margin < 1 else None)
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above & (F.lit(True) if low is None else F.col("score") >= low)
        n_above, n_inside = scored.agg(F.count_if(above), F.count_if(inside)).first()
        if n_above < wanted <= n_above + n_inside:
            break
        margin *= 4
    last = with_position(scored.where(inside).select("score", "id"), F.desc("score"), F.asc_nulls_last("id")).where(F.col("position") == wanted - n_above).first()
    return last["score"], last["id"]


def draw_highest(scored: DataFrame, wanted: int, accuracy: int = ACCURACY) -> DataFrame:
    """The ``wanted`` rows with the highest ``score``, with their ``rank`` from 1. Ties go to the smaller id, null last."""
    rows = scored.count()
    if not min(rows, wanted):
        return scored.withColumn("rank", F.lit(0).cast("long")).where(F.lit(False))
    score, last = _cutoff(scored, rows, min(rows, wanted), accuracy)
    tied = F.lit(True) if last is None else F.col("id") <= F.lit(last)
    taken = scored.where((F.col("score") > score) | (F.col("score") == score) & tied)
    # Rows with equal ids can tie at the very end.
    return with_position(taken, F.desc("score"), F.asc_nulls_last("id"), name="rank").where(F.col("rank") <= wanted)


def resample_documents(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
                       percent: int = PERCENT, fewest_words: int = FEWEST_WORDS, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS,
                       seed: int = SEED) -> DataFrame:
    """Score of every document, and its rank if it is drawn: (id, n_words, n_features, weight, score, rank).

    ``percent`` of the documents with at least ``fewest_words`` words are drawn,
    rounded down; ``rank`` is null for all others. A null or empty text has no
    features and weight 0. Rows with equal ids and texts score alike and are drawn one by one; a null
    id comes last among equals. Without targets all texts are weighed against an empty
    set. Other columns are ignored.
    """
    corpus = bucket_counts(docs.select(F.col(text_col).alias("text")), longest_run, buckets)
    target = bucket_counts(targets.select(F.col(target_text_col).alias("text")), longest_run, buckets)
    scored = score_documents(docs, bucket_gains(corpus, target), id_col, text_col, longest_run, seed)
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    able = scored.where(F.col("n_words") >= fewest_words)
    drawn = draw_highest(able.select("row", "id", "score"), able.count() * percent // 100)
    return scored.join(drawn.select("row", "rank"), "row", "left").drop("row").withColumnRenamed("id", id_col)


def resampling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn to resemble the benchmark texts."""
    out = resample_documents(read_documents(configure(spark), data_dir), read(spark, data_dir, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")
