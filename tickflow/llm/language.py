"""Language identification by sparse logistic regression on character n-grams.

Texts are vectors of TF-IDF weighted character n-grams of one to three
characters, hashed into a fixed number of buckets. Document frequencies are
counted over all labelled texts. A multinomial logistic regression is fitted by
follow-the-regularised-leader with an elastic-net penalty, which leaves most
weights at exactly zero, and its confidence is calibrated with a temperature
on documents set aside from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.grams import character_grams, code_points, held_out, labelled_sample, text_sums
from tickflow.llm.tables import read_documents
from tickflow.llm.words import parts
from tickflow.session import configure

BITS = 16
SIZES = (1, 2, 3)
#: The regression learns from about this many texts of each language at most.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
#: Brings the shares of single n-grams, a few thousandths, near to one.
SCALE = 50.0


def _codes(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    points, first = code_points(column)
    # Letters A to Z and those of the Latin-1 block in lower case.
    points = points + np.uint32(32) * ((points - np.uint32(0x41) < 26) | (points - np.uint32(0xC0) < 31))
    return [character_grams(points, first, size, BITS) for size in SIZES], first


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, texts with it) over all texts of a task."""
    found = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for part in parts(batch, "text", 1 << 17):
            codes, first = _codes(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            for at in range(0, part.num_rows, 64):  # 64 texts by all buckets: 4 MB of flags
                a, b = first[at], first[min(at + 64, part.num_rows)]
                seen = np.zeros((min(64, part.num_rows - at), 1 << BITS), dtype=bool)
                for each in codes:
                    seen[row[a:b] - at, each[a:b]] = True
                found += seen.sum(axis=0)
    found[0] = 0
    some = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(found[some])], ["bucket", "texts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 1) for k in range(batch.num_rows)):
            codes = np.concatenate(_codes(part.column("text"))[0])
            buckets, counts = np.unique(codes[codes > 0], return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "label": part.column("label"),
                "buckets": pa.array([buckets.astype(np.int32)], pa.list_(pa.int32())),
                "shares": pa.array([(counts / max(1, counts.sum())).astype(np.float32)], pa.list_(pa.float32()))})


@dataclass
class LanguageModel:
    """A weight for each bucket and language, inverse document frequency and temperature included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        codes, first = _codes(column)
        total = sum(text_sums(self.weights[each], first) for each in codes)
        count = sum(text_sums((each > 0).astype(np.float32), first) for each in codes)
        return softmax(total / np.maximum(count, 1)[:, None] + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Multinomial logistic regression, one example at a time, with L1 and L2 penalties on every weight."""

    def __init__(self, features: int, labels: int, rate: float = 0.5, smooth: float = 1.0, lasso: float = 0.01, ridge: float = 0.01):
        self.rate, self.smooth, self.lasso, self.ridge = rate, smooth, lasso, ridge
        self.gradients = np.zeros((features, labels))
        self.squares = np.zeros((features, labels))

    def weights(self, rows=slice(None)) -> np.ndarray:
        g, pull = self.gradients[rows], (self.smooth + np.sqrt(self.squares[rows])) / self.rate + self.ridge
        return np.where(np.abs(g) <= self.lasso, 0.0, (np.sign(g) * self.lasso - g) / pull)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(rows)
        off = softmax(values @ weights)
        off[label] -= 1
        slope = np.outer(values, off)
        squares = self.squares[rows] + slope**2
        self.gradients[rows] += slope - (np.sqrt(squares) - np.sqrt(self.squares[rows])) / self.rate * weights
        self.squares[rows] = squares


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The number to divide scores by that makes the labels likeliest, among steps of a tenth from 1/20 to 20."""
    if not len(labels):
        return 1.0
    steps = np.exp(np.arange(-30, 31) / 10)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def fit_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 sample_per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 3) -> LanguageModel:
    """Learn from all rows with a language, a text and an id outside the held-out quarter.

    Document frequencies cover all of them; the regression is fitted on a bounded
    sample of each language. Without such rows the model knows no language.
    """
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample, counts = labelled_sample(known, "id", "label", sample_per_language)
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 1), dtype=np.float32), np.zeros(1))
    found = (known.select("text").mapInArrow(_frequencies, "bucket int, texts long")
             .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    rarity = np.zeros(1 << BITS)
    rarity[found.column("bucket").to_numpy()] = np.log((1 + sum(counts.values())) / (1 + found.column("texts").to_numpy())) + 1
    rarity *= SCALE
    rows = sample.mapInArrow(_counted, "id long, label string, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    examples = []
    for k in order:
        buckets = np.append(np.asarray(rows.column("buckets")[k].values), 0)  # bucket 0 holds the bias
        values = np.append(np.asarray(rows.column("shares")[k].values) * rarity[buckets[:-1]], 1.0)
        examples.append((buckets, values, languages.index(rows.column("label")[k].as_py())))
    model, random = FollowTheLeader(1 << BITS, len(languages)), np.random.default_rng(1)
    apart = np.arange(len(examples)) % 8 == 7
    for _ in range(epochs):
        for k in random.permutation(np.flatnonzero(~apart)):
            model.learn(*examples[k])
    weights = model.weights()
    checks = [examples[k] for k in np.flatnonzero(apart)]
    heat = temperature(np.array([v @ weights[b] for b, v, _ in checks]), np.array([label for *_, label in checks]))
    return LanguageModel(languages, (np.where(np.arange(1 << BITS) > 0, rarity, 0)[:, None] * weights / heat).astype(np.float32), weights[0] / heat)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every document.

    ``score`` is the calibrated probability of the predicted language. A text that
    is null or has no letter gets "und" and 0, as does every text if the model knows
    no language; of equally likely languages the first by name is taken.
    Repeated rows are treated alike. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages or [UNKNOWN], dtype=object)
        for batch in batches:
            for part in parts(batch, "text"):
                likely = shared.value.probabilities(part.column("text"))
                unknown = ~part.column("lettered").to_numpy(zero_copy_only=False) | (not shared.value.languages)
                best = likely.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.where(unknown, UNKNOWN, names[best]), pa.string()),
                                                  pa.array(np.where(unknown, 0.0, likely[np.arange(len(best)), best]))], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lettered.alias("lettered"))
            .mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document and the probability of the prediction."""
    docs = read_documents(configure(spark), data_dir)
    return (identify_language(docs, fit_language(docs))
            .select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"))
