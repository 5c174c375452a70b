"""A table kept by date as a list of files, which loads lengthen and compaction shortens.

Every load writes a file for each date that it touches, so frequent loads and
late rows leave many small ones. The table is whatever its newest file list
names. A load or a compaction writes its files first and then publishes a new
list by one rename: a run that breaks off before that changes nothing, and readers
never see rows twice or not at all. Files of earlier lists stay where they are.
One writer per table is assumed, as in ``tickflow.sources.store``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.sources.store import Store

TARGET_SIZE = 128 << 20


class DataFile(NamedTuple):
    date: str
    size: int
    path: str


class DatedFiles:
    """The table ``name`` of a store. ``column`` holds the time whose UTC date a row is kept under."""

    def __init__(self, store: Store, name: str, schema: StructType, column: str = "timestamp"):
        self.store, self.name, self.schema, self.column = store, name, schema, column

    def files(self) -> list[DataFile]:
        lines = self.store._read_lines(f"{self.store._gen_dir(self.name, self.store.generation(self.name))}/_files") or []
        return [DataFile(date, int(size), path) for date, size, path in (line.split("\t", 2) for line in lines)]

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """All rows, or those of some dates; only their files are opened."""
        paths = [f.path for f in self.files() if dates is None or f.date in dates]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _publish(self, rows: DataFrame, by: list[str], kept: list[DataFile]) -> None:
        """Write ``rows`` in folders named by ``by``, of which the first is the date, and make them and ``kept`` the table."""
        store = self.store
        final = store._gen_dir(self.name, store.generation(self.name) + 1)
        staging = f"{store.table_dir('_staging')}/{uuid.uuid4().hex}"
        rows.repartition(*by).write.partitionBy(*by).parquet(staging)
        fs, root = store._fs(staging)
        found, listing = [], fs.listFiles(root, True)
        while listing.hasNext():
            status = listing.next()
            inner = status.getPath().toString().split(staging.rsplit("/", 1)[1] + "/", 1)[1]
            if inner.endswith(".parquet"):
                found.append(DataFile(inner.split("/")[0].split("=", 1)[1], status.getLen(), f"{final}/{inner}"))
        store._write_lines(f"{staging}/_files", ["\t".join(map(str, f)) for f in sorted(kept + found)])
        store._rename(staging, final)

    def append(self, rows: DataFrame) -> None:
        """Add a load: one further file for each date that it has rows of."""
        self._publish(rows.select(*self.schema.fieldNames(), F.to_date(self.column).cast("string").alias("_date")), ["_date"], self.files())

    def compact(self, target_size: int = TARGET_SIZE) -> int:
        """Merge small files until every date has at most one below ``target_size``; returns how many were merged.

        Small files are put together up to the target size, and each such set is one task's work, however large its
        date. Merged files can turn out smaller than their parts, so the files are looked at again
        until nothing is left to merge.
        """
        merged = 0
        while sets := self._mergeable(target_size):
            chosen = {f.path for files in sets for f in files}
            # Files of one load share their name, so the folders above it belong to the key.
            key = lambda path: path.split(f"/{self.name}/", 1)[1]
            spark = self.store.spark
            numbers = spark.createDataFrame([(key(f.path), f.date, n) for n, files in enumerate(sets) for f in files], "_key string, _date string, _set int")
            rows = spark.read.schema(self.schema).parquet(*sorted(chosen)).withColumn(
                "_key", F.element_at(F.split(F.col("_metadata.file_path"), f"/{self.name}/"), -1))
            self._publish(rows.join(numbers, "_key").drop("_key"), ["_date", "_set"], [f for f in self.files() if f.path not in chosen])
            merged += len(chosen)
        return merged

    def _mergeable(self, target_size: int) -> list[list[DataFile]]:
        """Sets of two or more small files of one date, each about as large as the target together."""
        small = defaultdict(list)
        for f in self.files():
            if f.size < target_size:
                small[f.date].append(f)
        sets = []
        for files in small.values():
            held: list[DataFile] = []
            for f in sorted(files, key=lambda f: f.size):
                held.append(f)
                if len(held) > 1 and sum(g.size for g in held) >= target_size:
                    sets.append(held)
                    held = []
            if len(held) > 1:
                sets.append(held)
        return sets
