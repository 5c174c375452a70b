"""Training corpus pipeline: documents in, the mix to train on out.

``run(spark, data_dir)`` takes the ``documents`` table of a data folder through
all ``STAGES``. Each stage gets what the one before it kept, read from Parquet,
and every stage but the last returns the columns of ``documents`` and a row
number. The first stage gives the numbers, and what later stages decide about a
row is joined by them, as ids can be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.credentials import redact_documents
from tickflow.llm.decontamination import decontaminate
from tickflow.llm.mixture import mixed_documents
from tickflow.llm.near_duplicates import drop_near_duplicates
from tickflow.llm.quality import accepted, fit_quality
from tickflow.llm.tables import ROW, read, read_documents
from tickflow.session import configure, scratch_dir


def _counted(docs: DataFrame) -> DataFrame:
    """Bring the character count up to date with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Without labels all are accepted."""
    labels = read(configure(spark), data_dir, "labels")
    if not labels.where("quality is not null").isEmpty():
        docs = accepted(docs, fit_quality(docs, labels))
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    configure(spark)
    return drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that are mostly benchmark go."""
    return _counted(decontaminate(docs, read(configure(spark), data_dir, "benchmark")))


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the values of secrets replaced by placeholders."""
    configure(spark)
    return _counted(redact_documents(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, with a copy number."""
    configure(spark)
    return mixed_documents(docs).drop(ROW)


STAGES = [
    ("quality classifier", accept_quality),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", cut_benchmarks),
    ("secret scan", redact_credentials),
    ("source mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order. What each keeps is written below the session's checkpoint folder."""
    docs, folder = read_documents(configure(spark), data_dir), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
