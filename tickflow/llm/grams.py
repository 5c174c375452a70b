"""Hashed character n-grams of whole Arrow text columns, and samples of labelled rows to learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.words import text_buffers

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a string column as numbers, and the offset of each text among them."""
    data, offsets = text_buffers(column)
    starts = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32), starts[offsets]


def character_grams(points: np.ndarray, first: np.ndarray, size: int, bits: int, in_words: bool = False) -> np.ndarray:
    """A bucket below 2**bits for the n-gram that starts at each character.

    Bucket 1 is left free for the caller. Bucket 0 stands for no n-gram: too close to the end of its text or, with
    ``in_words``, across a blank that is neither its first nor its last character.
    """
    n = len(points) - size + 1
    out = np.zeros(len(points), dtype=np.uint32)
    if n <= 0:
        return out
    codes = points[:n] * _FACTORS[0]
    for k in range(1, size):
        codes += points[k : n + k] * _FACTORS[k]
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x2C1B3C6D)
    codes >>= np.uint32(32 - bits)
    np.maximum(codes, 2, out=codes)
    if in_words:
        blank = points <= 32
        for k in range(1, size - 1):
            codes[blank[k : n + k]] = 0
    out[:n] = codes
    for k in range(1, size):
        ends = first[1:] - k
        out[ends[ends >= 0]] = 0
    return out


def text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values (rows of values) of each text; 0 for a text without any."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), dtype=np.float64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[some], axis=0, dtype=np.float64)
    return out


def held_out(id_col: str | Column) -> Column:
    """A fixed quarter of all ids, kept apart for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, id_col: str, label_col: str, most_per_label: int) -> tuple[DataFrame, dict]:
    """About ``most_per_label`` rows of each label (all of a rarer one), by a hash of the id, and the labels' full counts."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col(label_col) == F.lit(label), F.lit(min(1.0, most_per_label / count))).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("sample")), 11) / F.lit(float(1 << 53))
    return rows.where(draw < share), counts
