"""Mixing sources to target weights.

The words of every source are counted, each source gets a target number of
words, and target over size is the source's repetition rate. A document is
taken floor(rate) times, plus once more with a probability equal to the
fraction of the rate, decided by a hash of its id, its text and a seed, so the mix comes
out the same on every run. The texts are read once, for the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import ROW, read_documents, with_row_keys
from tickflow.llm.words import WORD_PATTERN
from tickflow.session import configure, materialize

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 20260101
SEEDS = 16


def word_count(text: str | Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words per source, from one row (source, source_size) per source.

    Sources in code point order, null last, have the given weights in turn and
    share the total of all sizes by weight. No target exceeds ``most_repeats``
    times its source's size; what is cut off is shared again by weight among the
    others. All targets are then min(most_repeats * size, level * weight) for one
    level, which is found by taking the sources in order of limit over weight.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("ratio", "place")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sizes.withColumn("place", F.row_number().over(by_name))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * float(most_repeats))
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything)
                                         - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "place", "level"))).over(everything)["level"]
    return (levels.withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: (id, size, source_size, target, copies). A
    null source is a source of its own. Texts that are null or without words have size 0 and no
    effect on the counts; a source that has only such texts gets target 0 and no
    copies. Rows with equal ids and texts are taken alike. Other columns are ignored.

    A few long documents can take a small source far off its target, so each
    source draws with ``SEEDS`` seeds and keeps the draw that comes closest.
    """
    key = [c for c in docs.columns if c == ROW]
    sized = materialize(docs.select(*key, F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                                    F.xxhash64(text_col).alias("mark")))
    targets = (source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
               .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))

    def copies(number: Column) -> Column:
        # 53 bits of the hash as a number from 0 up to, but not including, 1.
        draw = F.shiftrightunsigned(F.xxhash64("id", "mark", number + seed), 11) / F.lit(float(1 << 53))
        return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")

    def rated(sources: DataFrame) -> DataFrame:
        return sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")

    taken = [F.abs(F.sum(F.col("size") * copies(F.lit(k))) - F.first("target")) for k in range(SEEDS)]
    drawn = (rated(targets).groupBy("source").agg(F.array(*taken).alias("off"), *[F.first(c).alias(c) for c in ("source_size", "target", "rate")])
             .withColumn("number", F.array_position("off", F.array_min("off")).cast("int") - 1))
    return rated(drawn).select(*key, F.col("id").alias(id_col), "size", "source_size", "target", copies(F.col("number")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns and a copy number from 1.

    A column ``copy`` of the input is replaced.
    """
    out = docs.drop("copy")
    rows = with_row_keys(out)
    taken = mix_sources(rows, **options).where("copies > 0").select(F.col(ROW).alias("_taken_row"), "copies")
    return (rows.join(taken, rows[ROW] == F.col("_taken_row"))
            .select(*[rows[c] for c in out.columns], F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")))


def source_mixture_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document, size and target of its source, and the words that the mix takes of it."""
    out = mix_sources(read_documents(configure(spark), data_dir))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
