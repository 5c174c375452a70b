"""The tick table rules: defaults, NOT NULL and length limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.schemas import PRIMARY_SOURCE

SYMBOL_MAX = 20
SOURCE_MAX = 20


def conform_ticks(ticks: DataFrame, load_time: Column, default_source: str = PRIMARY_SOURCE) -> DataFrame:
    """Fill defaults and name the first broken rule in ``violation`` (NULL when the row conforms).

    Lengths count Unicode code points, as ``char_length`` does. Zero or
    negative prices are allowed: the table has no such check.
    """
    filled = (ticks.withColumn("source", F.coalesce(F.col("source"), F.lit(default_source)))
              .withColumn("created_at", F.coalesce(F.col("created_at"), load_time)))
    violation = (F.when(F.col("symbol").isNull(), F.lit("NULL_SYMBOL"))
                 .when(F.char_length("symbol") > SYMBOL_MAX, F.lit("SYMBOL_TOO_LONG"))
                 .when(F.col("price").isNull(), F.lit("NULL_PRICE"))
                 .when(F.col("timestamp").isNull(), F.lit("NULL_TIMESTAMP"))
                 .when(F.char_length("source") > SOURCE_MAX, F.lit("SOURCE_TOO_LONG")))
    return filled.select("id", "symbol", "price", "timestamp", "created_at", "source",
                         violation.alias("violation"))
