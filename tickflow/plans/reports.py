"""File reports: the weekly CSV export of stored daily bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import python_list_text
from tickflow.operators.ordering import with_position
from tickflow.plans.context import Tables, resolve_as_of
from tickflow.session import scratch_dir

CSV_HEADER = ["Symbol", "Date", "Open", "High", "Low", "Close", "Avg", "Records", "Sources"]
PRICE_COLS = ["open_price", "high_price", "low_price", "close_price", "avg_price"]


def export_name(today: dt.date) -> str:
    return f"market_data_export_{today:%Y%m%d}.csv"


def export_rows(daily_bars: DataFrame, today: dt.date) -> DataFrame:
    """The export's fields as text, newest date first, then symbol, from seven days ago on."""
    recent = daily_bars.where(F.col("date") >= F.lit(today - dt.timedelta(days=7)))
    fields = [F.col("symbol").alias("Symbol"), F.date_format("date", "yyyy-MM-dd").alias("Date")]
    fields += [F.col(c).cast("decimal(18,8)").cast("string").alias(h) for c, h in zip(PRICE_COLS, CSV_HEADER[2:7])]
    fields += [F.col("record_count").cast("string").alias("Records"),
               python_list_text("sources").alias("Sources")]
    return recent.orderBy(F.col("date").desc(), F.col("symbol").asc()).select(*fields)


def write_single_csv(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Write ``rows`` (already ordered) as one CSV file with header and CRLF line ends at ``target``.

    The week's bars are at most (pairs x 8) rows, so one writer task is enough.
    An earlier file at ``target`` is replaced.
    """
    staging = scratch_dir(spark, "csv")
    (rows.coalesce(1).write.option("header", True).option("lineSep", "\r\n")
     .option("quoteAll", False).csv(staging))
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = Path(staging).getFileSystem(conf)
    part = [st.getPath() for st in fs.listStatus(Path(staging)) if st.getPath().getName().startswith("part-")][0]
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(target).toUri(), conf)
    fs.mkdirs(Path(target).getParent())
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    fc.rename(part, Path(target), rename_opts)


def summary_csv_export(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Export last week's stored bars to ``market_data_export_YYYYMMDD.csv``; returns its data lines."""
    t = Tables(spark, data_dir)
    today = resolve_as_of(t, as_of).date()
    out_dir = out_dir or scratch_dir(spark, "exports")
    target = f"{out_dir.rstrip('/')}/{export_name(today)}"
    write_single_csv(spark, export_rows(t.daily_bars, today), target)
    back = (spark.read.option("header", True).option("lineSep", "\r\n")
            .schema(", ".join(f"`{h}` string" for h in CSV_HEADER)).csv(target)
            .withColumn("_order", F.monotonically_increasing_id()))
    return with_position(back, F.col("_order"), name="line_no").select(
        F.col("line_no").cast("int").alias("line_no"), *CSV_HEADER)
