"""A folder of Parquet tables with idempotent appends and whole-table replacement.

No transactional table format is assumed, so keyed writes are built from
two plain-Parquet moves:

* **append**: a batch is written under a staging name and then renamed to
  ``<table>/g<gen>/batch-<batch_id>``. A retried batch whose folder already
  exists is skipped, so a job re-run after a lost executor or driver
  never appends twice.
* **replace**: the new contents become generation ``g<gen+1>``; readers
  always take the newest committed generation, which appears as a whole by one
  rename. Older generations stay on disk untouched: reads of them remain valid,
  and the batches committed to them still count as committed.
* **replace by part**: a table that is laid out by a column, such as bars by
  date, gets a new generation that holds only the changed parts and a list of
  where all others lie. One rename makes all changes visible at once.
* **attach**: a table can start from existing Parquet data read in place;
  the first generation records its path, and appends land beside it.

Readers use ``recursiveFileLookup`` over the current generation, and folders
whose name starts with ``_`` (staging) are invisible to Spark's file
listing. One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import TABLES
from tickflow.session import configure

_GEN = re.compile(r"^g(\d{6})$")


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers (Hadoop FS, so the same code runs on HDFS or object stores)
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]

    def _rename(self, src: str, dst: str) -> bool:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise OSError(f"cannot move {src} to {dst}")
        return True

    # -- tables
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def generation(self, name: str) -> int:
        gens = [int(m.group(1)) for d in self._list_dirs(self.table_dir(name)) if (m := _GEN.match(d))]
        return max(gens) if gens else 0

    def _gen_dir(self, name: str, gen: int) -> str:
        return f"{self.table_dir(name)}/g{gen:06d}"

    def exists(self, name: str) -> bool:
        return self.generation(name) > 0

    def _base_file(self, name: str, gen: int) -> str:
        return f"{self._gen_dir(name, gen)}/_base_path"

    def _read_lines(self, path: str) -> list[str] | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            return str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")).splitlines()
        finally:
            stream.close()

    def _write_lines(self, path: str, lines: list[str]) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray("\n".join(lines).encode("utf-8")))
        finally:
            out.close()

    def _base_path(self, name: str, gen: int) -> str | None:
        """The external Parquet data a generation starts from, if it was attached rather than written."""
        lines = self._read_lines(self._base_file(name, gen))
        return lines[0] if lines else None

    def read(self, name: str, schema=None) -> DataFrame:
        """The current contents of a table (empty with its schema if it was never written)."""
        schema = schema or TABLES.get(name)
        gen = self.generation(name)
        if gen == 0:
            if schema is None:
                raise ValueError(f"table {name} has no data and no known schema")
            return self.spark.createDataFrame([], schema)
        parts = self.parts(name)
        if parts is not None:
            return self.read_parts(name, list(parts), schema)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        own = reader.parquet(self._gen_dir(name, gen))
        base = self._base_path(name, gen)
        if base is None:
            return own
        external = self.spark.read.schema(schema).parquet(base) if schema is not None else self.spark.read.parquet(base)
        return external.unionByName(own, allowMissingColumns=True)

    def _write_then_move(self, df: DataFrame, final: str, inner: str = "", partition_by=None, sort_within=None) -> None:
        """Write ``df`` to the folder ``inner`` of a staging folder, then give that its final name."""
        staging = f"{self.table_dir('_staging')}/{uuid.uuid4().hex}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging + inner)
        self._rename(staging, final)

    def append(self, name: str, df: DataFrame, batch_id: str, partition_by=None) -> bool:
        """Append ``df`` as batch ``batch_id``; returns False if that batch was already committed."""
        if self.has_batch(name, batch_id):
            return False
        self._write_then_move(df, f"{self._gen_dir(name, max(self.generation(name), 1))}/batch-{batch_id}",
                              partition_by=partition_by)
        return True

    def _batch_dir(self, name: str, batch_id: str) -> str | None:
        folders = (f"{self._gen_dir(name, gen)}/batch-{batch_id}" for gen in range(max(self.generation(name), 1), 0, -1))
        return next((folder for folder in folders if self._exists(folder)), None)

    def has_batch(self, name: str, batch_id: str) -> bool:
        """Whether the batch was ever committed, be it to a generation that has been replaced since."""
        return self._batch_dir(name, batch_id) is not None

    def batches(self, name: str) -> list[str]:
        """Ids of the batches in the current generation."""
        found = self._list_dirs(self._gen_dir(name, max(self.generation(name), 1)))
        return sorted(d.removeprefix("batch-") for d in found if d.startswith("batch-"))

    def all_batches(self, name: str) -> set[str]:
        """Ids of all batches ever committed, those of replaced generations included."""
        folders = (d for gen in range(1, self.generation(name) + 1) for d in self._list_dirs(self._gen_dir(name, gen)))
        return {d.removeprefix("batch-") for d in folders if d.startswith("batch-")}

    def read_batch(self, name: str, batch_id: str) -> DataFrame:
        """The rows of one committed batch, as they were written."""
        return self.spark.read.parquet(self._batch_dir(name, batch_id))

    def replace(self, name: str, df: DataFrame, partition_by=None, sort_within=None) -> int:
        """Make ``df`` the new contents of the table; returns the new generation number.

        ``df`` may read the current generation: the new one is written
        beside it and only becomes current once complete.
        """
        gen = self.generation(name) + 1
        self._write_then_move(df, self._gen_dir(name, gen), "/batch-base", partition_by, sort_within)
        return gen

    def parts(self, name: str) -> dict[str, str] | None:
        """The folder of each part of a table that is laid out by a column; None for other tables."""
        lines = self._read_lines(f"{self._gen_dir(name, self.generation(name))}/_parts")
        return None if lines is None else dict(line.split("\t", 1) for line in lines)

    def read_parts(self, name: str, values: list, schema=None) -> DataFrame:
        """The rows of some parts. Only their folders are listed and read."""
        parts, schema = self.parts(name), schema or TABLES.get(name)
        folders = [parts[str(v)] for v in values if str(v) in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace_parts(self, name: str, df: DataFrame, column: str, values: list) -> int:
        """Make ``df`` the new contents of the parts ``values`` of ``column``; returns the new generation number.

        Other parts are neither read nor written. A table that is not laid out
        by ``column`` yet is written as a whole this once. ``df`` must have no rows of other parts and
        no null in ``column``.
        """
        kept = self.parts(name)
        if kept is None:
            if self.exists(name):
                df = df.unionByName(self.read(name).where(~F.col(column).isin(list(values))).select(df.columns))
            kept = {}
        final = self._gen_dir(name, self.generation(name) + 1)
        staging = f"{self.table_dir('_staging')}/{uuid.uuid4().hex}"
        df.withColumn("_part", F.col(column).cast("string")).repartition("_part").write.partitionBy("_part").parquet(staging)
        changed = {d.removeprefix("_part="): f"{final}/{d}" for d in self._list_dirs(staging) if d.startswith("_part=")}
        kept = {value: folder for value, folder in kept.items() if value not in {str(v) for v in values}}
        self._write_lines(f"{staging}/_parts", [f"{value}\t{folder}" for value, folder in sorted((kept | changed).items())])
        self._rename(staging, final)
        return self.generation(name)

    def increments(self, name: str) -> dict[str, DataFrame]:
        """What the current generation consists of: the data it started from, if attached, and each batch, by a name that stays."""
        gen = self.generation(name)
        base = self._base_path(name, gen)
        found = {} if base is None else {f"g{gen}-attached": self.spark.read.parquet(base)}
        return found | {f"g{gen}-{b}": self.spark.read.parquet(f"{self._gen_dir(name, gen)}/batch-{b}") for b in (self.batches(name) if gen else [])}

    def seed(self, name: str, df: DataFrame) -> None:
        """Import an existing table as the first generation by copying it (no-op if the table exists)."""
        if not self.exists(name):
            self.replace(name, df)

    def attach(self, name: str, path: str) -> None:
        """Start a table from the Parquet data at ``path`` without copying it (no-op if the table exists).

        The data at ``path`` is only read: appends land in the store beside it,
        and a replacement writes a new generation that no longer refers to it.
        """
        if self.exists(name):
            return
        gen_dir = self._gen_dir(name, 1)
        staging = f"{self.table_dir('_staging')}/{uuid.uuid4().hex}"
        fs, st = self._fs(staging)
        fs.mkdirs(st)
        self._write_lines(f"{staging}/_base_path", [path])
        self._rename(staging, gen_dir)
