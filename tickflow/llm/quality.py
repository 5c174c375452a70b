"""Quality classifier with learned subword embeddings.

A document is the average of the vectors of its words and of the character
n-grams inside them, all hashed into a fixed number of buckets; a softmax layer
on top gives the probability that the document is good. Vectors and layer are
trained with plain stochastic gradient descent in numpy on a bounded sample of
labelled documents, then every whole text is scored inside Spark tasks.

For scoring, each vector is multiplied with the softmax layer beforehand, which
leaves one number per bucket: a document's logit is an average of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.grams import character_grams, code_points, held_out, labelled_sample, text_sums
from tickflow.llm.tables import read, read_documents
from tickflow.llm.words import parts, split_words
from tickflow.session import configure

BITS = 17
SIZES = (3, 4)
AGAIN = 1
#: The classifier learns from about this many documents of each label at most.
SAMPLE_PER_LABEL = 600
ACCEPT = 0.7


def _features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket of each feature, first feature of each text) for n-grams of each size, words and word pairs.

    Bucket 0 is none. Of pairs, only a word that follows itself counts, in one bucket for all words.
    """
    points, first = code_points(column)
    words = split_words(column)
    hashes = words.hashes()
    again = np.zeros(len(hashes), dtype=np.uint32)
    again[1:][hashes[1:] == hashes[:-1]] = AGAIN
    heads = words.first[:-1]
    again[heads[heads < len(again)]] = 0
    return [*((character_grams(points, first, size, BITS, in_words=True), first) for size in SIZES),
            (np.maximum((hashes >> np.uint64(64 - BITS)).astype(np.uint32), 2), words.first), (again, words.first)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, buckets, shares of all features of the text) for the documents to learn from."""
    for batch in batches:
        for part in (batch.slice(k, 1) for k in range(batch.num_rows)):
            codes = np.concatenate([codes for codes, _ in _features(part.column("text"))])
            buckets, counts = np.unique(codes[codes > 0], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "label": part.column("label"),
                "buckets": pa.array([buckets.astype(np.int32)], pa.list_(pa.int32())),
                "shares": pa.array([(counts / max(1, counts.sum())).astype(np.float32)], pa.list_(pa.float32()))})


@dataclass
class QualityModel:
    """One weight for each bucket, and the logit of a text without features."""

    weights: np.ndarray
    bias: float

    def logits(self, column: pa.Array) -> np.ndarray:
        total, count = 0.0, 0
        for codes, first in _features(column):
            total = total + text_sums(self.weights[codes], first)
            count = count + text_sums((codes > 0).astype(np.float32), first)
        return total / np.maximum(count, 1) + self.bias


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], prior: float, dim: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 1) -> QualityModel:
    """Stochastic gradient descent over (label 0 or 1, buckets, shares). ``prior`` is the log odds of label 1 among all labelled rows."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    layer = np.zeros((dim, 2), dtype=np.float32)
    steps, done = epochs * max(1, len(examples)), 0
    for _ in range(epochs):
        for k in random.permutation(len(examples)):
            label, buckets, shares = examples[k]
            step = rate * (1 - done / steps)
            done += 1
            mean = shares @ vectors[buckets]
            scores = mean @ layer
            off = np.exp(scores - scores.max())
            off /= off.sum()
            off[label] -= 1
            back = layer @ off
            layer -= step * np.outer(mean, off)
            # A bucket's share of a text is small; without the factor its vector would hardly move.
            vectors[buckets] -= (step * len(buckets) ** 0.5) * np.outer(shares, back)
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    weights[0] = 0
    sampled = np.mean([e[0] for e in examples]) if examples else 0.5
    sampled = np.log(sampled / (1 - sampled)) if 0 < sampled < 1 else prior
    return QualityModel(weights.astype(np.float32), float(prior - sampled))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from ``labels`` (id, quality 0 or 1), of which the held-out quarter of ids is never used.

    Texts are turned into bucket shares where they lie; only those of the
    bounded sample come to the driver. Without labels every text scores 0.5.
    """
    known = (labels.where(~held_out(id_col) & F.col("quality").isin(0, 1))
             .groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("label")))
    sample, counts = labelled_sample(known, "id", "label", sample_per_label)
    # The sample is bounded by sample_per_label, so it goes to the texts, not they to it.
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
            .mapInArrow(_counted, "id long, label int, buckets array<int>, shares array<float>").toArrow().combine_chunks())
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    examples = [(rows.column("label")[k].as_py(), np.asarray(rows.column("buckets")[k].values), np.asarray(rows.column("shares")[k].values)) for k in order]
    return train(examples, float(np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document: the probability, from 0 to 1, that it is good.

    Null texts count as empty; texts without words get the score of the labels'
    overall odds. Repeated rows are scored alike. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                logits = np.clip(shared.value.logits(part.column("text")), -30, 30)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-logits)))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col))


def accepted(docs: DataFrame, model: QualityModel, text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The rows whose texts score at least ``accept``, with all columns. Each row is judged as it passes, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, text_col):
                logits = np.clip(shared.value.logits(part.column(text_col)), -30, 30)
                yield part.filter(pa.array(1 / (1 + np.exp(-logits)) >= accept))

    return docs.mapInArrow(accept_rows, docs.schema)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is accepted."""
    docs = read_documents(configure(spark), data_dir)
    scored = score_quality(docs, fit_quality(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
