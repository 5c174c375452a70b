"""Catalog tables over Parquet folders, and additive schema changes recorded in the catalog.

Adding a column with a DEFAULT records the default in the table's schema;
data files written before the change are not rewritten and read the
default for the missing column, and later inserts that omit the column get
it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_parquet_table(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    """An external catalog table over the Parquet files at ``location`` (no-op if it exists)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def add_column_with_default(spark: SparkSession, name: str, column: str, sql_type: str, default_sql: str) -> bool:
    """Add ``column`` with a default unless the table already has it; True if it was added."""
    if column in spark.table(name).columns:
        return False
    spark.sql(f"ALTER TABLE {name} ADD COLUMN `{column}` {sql_type} DEFAULT {default_sql}")
    return True


def insert_rows(df: DataFrame, name: str) -> None:
    """Append ``df`` (columns by name; omitted columns take their defaults) to a catalog table."""
    cols = ", ".join(f"`{c}`" for c in df.columns)
    view = f"_insert_{abs(hash((name, tuple(df.columns)))) % 10**9}"
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {view}")
