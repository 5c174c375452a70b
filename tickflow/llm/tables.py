"""Typed reads of the text tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import scratch_dir
from tickflow.sources.tables import table_path

#: A column that tells rows apart whose ids are null or repeated.
ROW = "_corpus_row_number"

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_row_keys(rows: DataFrame) -> DataFrame:
    """The rows with a unique number in ``ROW``. Rows that have one are returned as they are.

    Others are stored with it in the checkpoint folder: numbered a second time,
    rows could get other numbers.
    """
    if ROW in rows.columns:
        return rows
    folder = scratch_dir(rows.sparkSession, "rows")
    rows.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents")
