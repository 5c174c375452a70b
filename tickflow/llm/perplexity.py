"""Quality rules with a perplexity band for each language.

A modified Kneser-Ney model of character 5-grams is estimated over all texts of
the corpus. Spark counts the grams and works out their probabilities with
aggregations and joins, so the model grows with the corpus: it is stored in
slices, each a sorted array of grams with their logarithms, and neither the
driver nor any task ever holds all of it. Tasks put texts into blocks, each block
asks every slice once for the grams that it contains, and the answers meet the
block again in a group of their own.

Texts are dealt into two halves by their contents, and each is scored with what
the other half taught. Otherwise gibberish would vouch for itself: grams that
occur nowhere else would be fully expected where they occur.

Documents that pass the plain rules are rejected if their perplexity a word lies
outside the band of their language: too low is repetitive or generated from a
template, too high is not running text. The band is set around the median of
the language by a multiple of its quartiles' distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import read_documents
from tickflow.llm.words import mix, parts, split_words, text_buffers, windows
from tickflow.session import configure, materialize

ORDER = 5
#: A character counts by the last 12 bits of its code point, which tell all alphabets up to U+0FFF apart.
CHAR_BITS = 12
#: What comes before a text: line ends.
BEFORE = 10
#: A task passes its counts on when it holds this many different grams.
HELD = 1 << 22
BLOCK_BYTES = 16 << 20
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50
#: A band reaches this many distances between the quartiles below the first and above the third.
BAND = 5.0
#: Steps of the natural logarithm of perplexity in which quartiles are counted.
STEP = 0.001

_LINES = np.zeros(256, dtype=bool)
_LINES[0x0A] = True


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram that ends at each character of the texts, and the position of each text's first character."""
    data, offsets = text_buffers(column)
    is_start = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(data & 0xC0, 0x80, out=is_start[:-1])
    first = np.concatenate([[0], np.cumsum(is_start[:-1])])[offsets]
    last = np.flatnonzero(is_start[1:])
    chars = data[last].astype(np.int64)
    wide = np.flatnonzero(chars >= 0x80)
    chars[wide] = (data[np.maximum(last[wide] - 1, 0)].astype(np.int64) & 0x3F) << 6 | chars[wide] & 0x3F
    place = np.arange(len(chars)) - np.repeat(first[:-1], np.diff(first))
    grams = chars.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(chars), BEFORE, dtype=np.int64)
        earlier[back:] = chars[: max(len(chars) - back, 0)]
        earlier[place < back] = BEFORE
        grams |= earlier << (CHAR_BITS * back)
    return grams, first


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, half, count) over the texts of a task."""
    def sent(keys, counts):
        return pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array((keys & 1).astype(np.int32)), pa.array(counts)], ["gram", "half", "count"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for part in parts(batch, "text"):
            grams, first = _grams(part.column("text"))
            half = np.repeat(part.column("half").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first))
            held.append(np.unique(grams << 1 | half, return_counts=True))
            if sum(len(k) for k, _ in held) > HELD:
                held = [_summed(held)]
                if len(held[0][0]) > HELD // 2:
                    yield sent(*held.pop())
    if held:
        yield sent(*_summed(held))


def _end(gram: Column, order: int) -> Column:
    """The last ``order`` characters of a gram."""
    return gram.bitwiseAND(F.lit((1 << (CHAR_BITS * order)) - 1))


def _discounts(counts: DataFrame) -> list[list[float]]:
    """For each half, what is taken off grams seen 0, 1, 2, and 3 or more times."""
    row = counts.agg(*[F.count_if(F.col(f"n{half}") == k) for half in (0, 1) for k in (1, 2, 3, 4)]).first()
    out = []
    for seen in (row[:4], row[4:]):
        often = [n + 0.5 for n in seen]
        base = often[0] / (often[0] + 2 * often[1])
        out.append([0.0, *(min(max(k - (k + 1) * base * often[k] / often[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])
    return out


def train_model(texts: DataFrame) -> tuple[DataFrame, int]:
    """(gram, p0, p1) of every 5-gram in column ``text``, and the number of characters.

    ``p0`` and ``p1`` are the probabilities of its last character after the others as the texts with
    ``half`` 0 and 1 teach them, interpolated over all orders. Grams that only the other half has are there too.
    """
    counts = materialize(texts.select("text", "half").mapInArrow(_gram_counts, "gram long, half int, count long").groupBy("gram").agg(
        *[F.sum(F.when(F.col("half") == half, F.col("count")).otherwise(0)).alias(f"n{half}") for half in (0, 1)]))
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a gram
        levels.append(materialize(levels[-1].groupBy(_end(F.col("gram"), order).alias("gram")).agg(
            *[F.count_if(F.col(f"n{half}") > 0).alias(f"n{half}") for half in (0, 1)])))
    model = None
    for order, level in enumerate(reversed(levels), 1):
        if model is None:
            level = level.withColumns({f"p{half}": F.lit(1.0 / (1 << CHAR_BITS)) for half in (0, 1)})
        else:
            level = level.withColumn("end", _end(F.col("gram"), order - 1)).join(model.withColumnRenamed("gram", "end"), "end")
        context = Window.partitionBy(F.shiftright("gram", CHAR_BITS))  # at most 2 ** CHAR_BITS grams each
        chances = {}
        for half, taken in enumerate(_discounts(level)):
            n, lower = F.col(f"n{half}"), F.col(f"p{half}")
            off = F.element_at(F.array(*map(F.lit, taken)), F.least(n, F.lit(3)).cast("int") + 1)
            total = F.sum(n).over(context)
            chances[f"p{half}"] = F.when(total > 0, (n - off + F.sum(off).over(context) * lower) / total).otherwise(lower)
        model = level.select("gram", *[p.alias(name) for name, p in chances.items()])
    return materialize(model), counts.agg(F.coalesce(F.sum(F.col("n0") + F.col("n1")), F.lit(0))).first()[0]


def _pack(table: pa.Table) -> pa.Table:
    """One slice of the model: sorted grams and the logarithms of their probabilities."""
    grams = table.column("gram").to_numpy()
    order = np.argsort(grams)
    logs = [np.log(table.column(p).to_numpy()[order]).astype(np.float32).tobytes() for p in ("p0", "p1")]
    return pa.table({"slice": table.column("slice")[:1], "grams": [grams[order].tobytes()], "logs0": [logs[0]], "logs1": [logs[1]]})


def store_model(model: DataFrame, slices: int) -> DataFrame:
    """The model as one row of sorted arrays for each slice."""
    return materialize(model.withColumn("slice", F.col("gram") % slices).groupBy("slice").applyInArrow(
        _pack, "slice long, grams binary, logs0 binary, logs1 binary"))


def _pressed(grams: np.ndarray) -> bytes:
    """Sorted grams as compressed differences, after their number."""
    steps = np.diff(grams, prepend=0).view(np.uint8).reshape(-1, 8)
    return len(grams).to_bytes(8, "little") + pa.compress(steps.T.tobytes(), codec="zstd", asbytes=True)


def _unpressed(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    steps = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), dtype=np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.int64).ravel())


def _wanted(texts: pa.RecordBatch, slices: int) -> np.ndarray:
    """All grams of a block of texts, by slice of the model and then by value."""
    grams = np.unique(np.concatenate([np.unique(_grams(p.column("text"))[0]) for p in parts(texts, "text")]))
    return grams[np.argsort(grams % slices, kind="stable")]


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """The logarithms of the grams that blocks ask one slice for."""
    known, *logs = (np.frombuffer(model.column(c)[0].as_buffer(), dtype=t) for c, t in (("grams", np.int64), ("logs0", np.float32), ("logs1", np.float32)))
    at = [np.searchsorted(known, _unpressed(g.as_py())) for g in asked.column("grams")]
    return pa.table({"block": asked.column("block"), "slice": asked.column("slice"),
                     **{f"logs{half}": pa.array([logs[half][a].tobytes() for a in at], pa.binary()) for half in (0, 1)}})


def _rules(column: pa.Array) -> dict[str, np.ndarray]:
    """What the plain rules count in each text."""
    words, lines = split_words(column), split_words(column, _LINES)
    _, offsets = text_buffers(column)
    hashes = words.hashes()
    size = len(words.data)
    edge = np.zeros(size + 1, dtype=np.int8)
    np.add.at(edge, words.start, 1)
    np.subtract.at(edge, words.end, 1)
    inside = np.cumsum(edge[:size], dtype=np.int8).astype(bool) & ((words.data & 0xC0) != 0x80)
    symbol = np.isin(words.data, np.frombuffer(SYMBOLS.encode(), dtype=np.uint8))
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    own = lambda number: mix(number.astype(np.uint64) + np.uint64(1))

    triples, at = windows(hashes, words.first, 3)
    _, same, often = np.unique(triples ^ own(words.text_of_word()[at]), return_inverse=True, return_counts=True)
    again = at[often[same] > 1]
    repeated = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        repeated[again + k] = True

    worded = np.searchsorted(words.start, lines.start) < np.searchsorted(words.start, lines.end)
    text = lines.text_of_word()[worded]
    _, earliest = np.unique(lines.hashes()[worded] ^ own(text), return_index=True)
    return {
        "n_words": np.diff(words.first), "word_chars": count(inside), "n_symbols": count(symbol),
        "n_dup_lines": np.bincount(text, minlength=words.texts) - np.bincount(text[earliest], minlength=words.texts),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(repeated)])[words.first]),
    }


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_perplexity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(id, lang, the counts of the plain rules, log_perplexity) of every document.

    ``log_perplexity`` is the negative logarithm of a text's probability, divided by its number of words.
    """
    texts = _texts(docs, id_col, text_col, lang_col)
    model, chars = train_model(texts)
    slices = 2 * max(4, chars >> 27, model.count() >> 22) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts in compressed blocks."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in parts(batch, "text", BLOCK_BYTES):
                block += 1
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])

    def opened(table: pa.Table) -> pa.RecordBatch:
        return pa.ipc.open_stream(table.column("texts")[0].as_buffer()).read_next_batch()

    def ask(table: pa.Table) -> pa.Table:
        """The grams that a block needs from each slice."""
        grams = _wanted(opened(table), slices)
        wanted, at = np.unique(grams % slices, return_index=True)
        return pa.table({"block": pa.array(table.column("block").to_pylist() * len(wanted), pa.int64()), "slice": pa.array(wanted, pa.int64()),
                         "grams": pa.array([_pressed(g) for g in np.split(grams, at[1:]) if len(g)], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = opened(table), answers.sort_by("slice")
        logs = [np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(v.as_buffer(), dtype=np.float32) for v in answers.column(c))])
                for c in ("logs0", "logs1")]
        known = _wanted(texts, slices)
        if len(known) != len(logs[0]):
            raise RuntimeError("the texts changed while they were scored")
        order = np.argsort(known)
        known, logs = known[order], np.stack(logs)[:, order].astype(np.float64)
        out = []
        for part in parts(texts, "text"):
            grams, first = _grams(part.column("text"))
            other = 1 - np.repeat(part.column("half").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first))
            sums = np.concatenate([[0.0], np.cumsum(logs[other, np.searchsorted(known, grams)])])[first]
            counts = _rules(part.column("text"))
            out.append(pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("lang"), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS),
                 pa.array(-np.diff(sums) / np.maximum(counts["n_words"], 1))], ["id", "lang", *_COUNTS, "log_perplexity"]))
        return pa.Table.from_batches(out)

    # Blocks are dealt out once: they ask and are scored where they lie, so the corpus is on disk a single time.
    packed = texts.mapInArrow(pack, "block long, texts binary").repartition("block")
    answers = (packed.groupBy("block").applyInArrow(ask, "block long, slice long, grams binary").groupBy("slice")
               .cogroup(store_model(model, slices).groupBy("slice")).applyInArrow(_answer, "block long, slice long, logs0 binary, logs1 binary"))
    kind = docs.schema[id_col].dataType.simpleString()
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, lang string, {', '.join(f'{c} long' for c in _COUNTS)}, log_perplexity double").withColumnRenamed("id", id_col)


def _texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                       F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int").alias("half"))


def perplexity_bands(scored: DataFrame, band: float = BAND) -> DataFrame:
    """(lang, lowest, highest) from the quartiles of log perplexity, counted exactly in steps of ``STEP``."""
    steps = scored.groupBy("lang", F.round(F.col("log_perplexity") / STEP).alias("step")).count()
    own = Window.partitionBy("lang")
    ranked = steps.withColumn("upto", F.sum("count").over(own.orderBy("step"))).withColumn("all", F.sum("count").over(own))
    quartile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("step"))) * STEP
    return (ranked.groupBy("lang").agg(quartile(0.25).alias("low"), quartile(0.75).alias("high"))
            .select("lang", (F.col("low") - band * (F.col("high") - F.col("low")) - STEP).alias("lowest"),
                    (F.col("high") + band * (F.col("high") - F.col("low")) + STEP).alias("highest")))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", band: float = BAND) -> DataFrame:
    """Counts, perplexity and verdict of every document.

    Returns (id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_perplexity, base_failed, kept). ``base_failed``: under
    50 words, or more than half of them in three-word sequences that repeat in the
    text. Others are kept if their perplexity a word is within the band of their
    language, both ends included. A null text counts as empty and fails; a
    null language is one of its own. Repeated rows are judged alike. Other
    columns are ignored.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    scored = materialize(score_perplexity(docs, id_col, text_col, lang_col).withColumn("base_failed", failed))
    bands = perplexity_bands(scored.where("not base_failed"), band)
    return (scored.join(bands, "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False)))
            .drop("lowest", "highest"))


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the plain rules, perplexity and verdict of every document."""
    out = judge_quality(read_documents(configure(spark), data_dir))
    return out.select("doc_id", *_COUNTS, "base_failed", "kept", F.exp("log_perplexity").alias("perplexity"))
