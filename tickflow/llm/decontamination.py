"""Removal of benchmark passages from training documents.

The benchmark's items are normalised to words and put into one suffix
automaton: a graph that, reading a text word by word, always knows the longest
passage of any item that ends at the current word. Documents are streamed
through it once. Where that passage is at least a window long, its words are
hit; documents lose the passages, or go altogether if too much of them is hit.

Automata are built in tasks, each of about ``BLOCK_WORDS`` words at most, and kept in the
checkpoint folder. The driver hands them to the searching tasks one at a time, so neither holds
more than one, however large the benchmark is.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import ROW, read, read_documents, with_row_keys
from tickflow.llm.words import parts, split_words, text_buffers
from tickflow.session import configure, materialize

WINDOW = 10
#: A document goes if more than this share of its words is hit.
MOST_COVERAGE = 0.5
#: An automaton of so many words takes about 60 MB in a task.
BLOCK_WORDS = 100_000

# Words are made of digits, letters from a to z and all characters beyond ASCII; A to Z count as a to z.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class SuffixAutomaton:
    """All passages of the items, as states that share their endings.

    ``longest`` is the length of a state's longest passage, ``shorter`` the state
    of its longest ending that occurs in more places, ``after`` the next state by word.
    """

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], window: int):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([words for _, words in items])) if items else np.zeros(0, dtype=np.uint64)
        self.least = min([window, *(len(words) for _, words in items)])
        self.longest, self.shorter, self.after = [0], [-1], [{}]
        sequences = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: For each state with a window or with a whole short item: (length, items that have it).
        self.found: dict[int, list[tuple[int, set[int]]]] = {}
        for name, words in sequences:
            size = min(window, len(words))
            for _, state, length in self.follow(words):
                if length >= size:
                    while self.longest[self.shorter[state]] >= size:
                        state = self.shorter[state]
                    known = self.found.setdefault(state, [])
                    of = next((names for n, names in known if n == size), None)
                    if of is None:
                        known.append((size, of := set()))
                    of.add(name)

    def _state(self, longest: int, shorter: int, after: dict) -> int:
        self.longest.append(longest)
        self.shorter.append(shorter)
        self.after.append(after)
        return len(self.longest) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the passage of ``state`` plus ``word``, set apart from longer passages that end the same."""
        target, size = self.after[state][word], self.longest[state] + 1
        if self.longest[target] == size:
            return target
        apart = self._state(size, self.shorter[target], dict(self.after[target]))
        self.shorter[target] = apart
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = apart
            state = self.shorter[state]
        return apart

    def _extend(self, state: int, word: int) -> int:
        if word in self.after[state]:
            return self._split(state, word)
        new = self._state(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._split(state, word)
        return new

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length of the longest passage that ends there) for each word."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.after[state]:
                state = self.shorter[state]
                length = self.longest[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
            yield at, state, length

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Spans of words that occurrences cover, joined where they touch, and the items that occur."""
        spans: list[tuple[int, int]] = []
        names: set[int] = set()
        for at, state, length in self.follow(words):
            if length < self.least:
                continue
            while state > 0:
                for size, of in self.found.get(state, ()):
                    if size <= length:
                        names |= of
                        begin = at + 1 - size
                        while spans and spans[-1][1] >= begin:
                            begin = min(begin, spans.pop()[0])
                        spans.append((begin, at + 1))
                state = self.shorter[state]
        return spans, names


def _pieces(window: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts items into pieces of at most ``most`` words that overlap so far that each window lies in one of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                words = _split(part.column("text"))
                hashes, found = words.hashes(), []
                for name, first, end in zip(part.column("item").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
                    if first < end:
                        found += [(name, hashes[at : min(at + most, end)]) for at in range(first, max(first + 1, end - window + 1), most - window + 1)]
                yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in found], pa.int64()), pa.array([piece.tobytes() for _, piece in found], pa.binary())],
                                                 ["item", "words"])
    return cut


def _build(window: int) -> Callable[[pa.Table], pa.Table]:
    def build(pieces: pa.Table) -> pa.Table:
        items = [(name, np.frombuffer(words, dtype=np.uint64)) for name, words in zip(*(pieces.column(c).to_pylist() for c in ("item", "words")))]
        return pa.table({"block": pieces.column("block")[:1], "automaton": pa.array([pickle.dumps(SuffixAutomaton(items, window))], pa.binary())})
    return build


def _automata(items: DataFrame, window: int, block_words: int) -> DataFrame:
    """(block, automaton) over all items, built in tasks and stored. Equal pieces of an item, or of items without an id, count once."""
    pieces = materialize(items.mapInArrow(_pieces(window, max(2 * window, block_words // 8)), "item long, words binary").dropDuplicates())
    words = pieces.agg(F.sum(F.length("words")) / 8).first()[0] or 0
    block = F.pmod(F.xxhash64("item", "words"), F.lit(max(1, -(-int(words) // block_words)))).alias("block")
    return materialize(pieces.select(block, "item", "words").groupBy("block").applyInArrow(_build(window), "block long, automaton binary"))


def _split(column: pa.Array):
    return split_words(column, _BETWEEN, _LOWER)


def _runs(known: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``least`` words of one text that all occur in the benchmark."""
    edge = np.zeros(len(known) + 1, dtype=bool)
    edge[first] = True
    edge[0] = edge[-1] = True
    edge[1:-1] |= known[1:] != known[:-1]
    cuts = np.flatnonzero(edge)
    good = (np.diff(cuts) >= least) & known[cuts[:-1]] if len(known) else np.zeros(0, dtype=bool)
    return zip(cuts[:-1][good].tolist(), cuts[1:][good].tolist())


_SPANS = "array<struct<start:int,stop:int,from:int,to:int>>"


def _search(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = shared.value
        for batch in batches:
            for part in parts(batch, "text"):
                words = _split(part.column("text"))
                hashes = words.hashes()
                places = np.minimum(np.searchsorted(graph.vocabulary, hashes), max(0, len(graph.vocabulary) - 1))
                known = graph.vocabulary[places] == hashes if len(graph.vocabulary) else np.zeros(len(hashes), dtype=bool)
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                names: list[set[int]] = [set() for _ in range(part.num_rows)]
                _, offsets = text_buffers(part.column("text"))
                for begin, end in _runs(known, words.first, graph.least):
                    hit, of = graph.search(places[begin:end].tolist())
                    if hit:
                        text = int(np.searchsorted(words.first, begin, side="right")) - 1
                        names[text] |= of
                        for a, b in hit:
                            before, inside = (words.data[x:y] for x, y in ((offsets[text], words.start[begin + a]), (words.start[begin + a], words.end[begin + b - 1])))
                            at = int(((before & 0xC0) != 0x80).sum())
                            spans[text].append({"start": begin + a - int(words.first[text]), "stop": begin + b - int(words.first[text]),
                                                "from": at, "to": at + int(((inside & 0xC0) != 0x80).sum())})
                kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "stop", "from", "to")]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.diff(words.first)), pa.array(spans, kind),
                                                  pa.array([sorted(x - {None}) for x in names], pa.list_(pa.int64()))], ["id", "n_words", "spans", "items"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(search, f"id {kind}, n_words long, spans {_SPANS}, items array<long>")


def _merged(spans: Column) -> Column:
    """Overlapping spans of several blocks joined, in order."""
    none = F.array().cast(_SPANS)

    def step(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"),
                          last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))
        touch = F.coalesce(last["stop"] >= span["start"], F.lit(False))
        return F.when(touch, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, lambda done, span: step(done, span).cast(_SPANS))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of an item, or a shorter item as a whole.

    Returns one row per document: (id, n_words, spans, items). ``spans`` are
    joined and in order, as words start to stop and characters from to to;
    ``items`` are the ids of the items found. Null texts have no words; items
    without words are never found, and those with a null id are not named. Rows with null or equal ids
    each have their own row. For a benchmark of several blocks the documents are
    numbered, and stored for that.
    """
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    text, context = F.col(text_col).alias("text"), docs.sparkSession.sparkContext
    automata = _automata(asked, window, block_words)
    blocks = [r.block for r in automata.select("block").collect()]

    def shared(block: int) -> Broadcast:
        return context.broadcast(pickle.loads(automata.where(F.col("block") == block).first()["automaton"]))

    if len(blocks) < 2:
        only = shared(blocks[0]) if blocks else context.broadcast(SuffixAutomaton([], window))
        return _search(docs.select(F.col(id_col).alias("id"), text), only).withColumnRenamed("id", id_col)
    rows = with_row_keys(docs.select(*dict.fromkeys([id_col, text_col, *(c for c in docs.columns if c == ROW)])))
    texts = rows.select(F.struct(F.col(ROW).alias("row"), F.col(id_col).alias("id")).alias("id"), text)
    every = []
    for block in blocks[:-1]:
        automaton = shared(block)
        every.append(materialize(_search(texts, automaton).where(F.size("spans") > 0)))
        automaton.destroy()
    every.append(_search(texts, shared(blocks[-1])))  # has a row for each document, hit or not
    return (reduce(DataFrame.unionByName, every).groupBy(F.col("id.row").alias("_group"))
            .agg(F.first("id.id").alias(id_col), F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
            .drop("_group"))


def covered_words() -> Column:
    return F.aggregate("spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"]).cast("long")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of the spans."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        s["to"].alias("at"), F.concat(done["out"], F.substring(text, done["at"] + 1, s["from"] - done["at"])).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def decontaminate(docs: DataFrame, items: DataFrame, most_coverage: float = MOST_COVERAGE, **options) -> DataFrame:
    """The documents without benchmark passages, all columns kept.

    Documents of which more than ``most_coverage`` of the words are hit are left
    out; others lose the passages. Each row is judged by its own text, whatever its id.
    """
    text_col, rows = options.get("text_col", "text"), with_row_keys(docs)
    hit = (find_benchmark_passages(rows, items, **options | {"id_col": ROW}).where(F.size("spans") > 0)
           .select(F.col(ROW).alias("_hit_row"), F.col("spans").alias("_hit_spans"), (covered_words() > most_coverage * F.col("n_words")).alias("_hit_most")))
    clean = F.when(F.col("_hit_row").isNull(), rows[text_col]).otherwise(without_spans(rows[text_col], F.col("_hit_spans")))
    return (rows.join(hit, rows[ROW] == F.col("_hit_row"), "left").where("_hit_most is null or not _hit_most")
            .select(*[clean.alias(c) if c == text_col else rows[c] for c in docs.columns]))


def benchmark_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, words in benchmark passages, and the items found."""
    found = find_benchmark_passages(read_documents(configure(spark), data_dir), read(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", covered_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
