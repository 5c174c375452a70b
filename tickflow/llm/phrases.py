"""Phrases of several words that occur more often than their parts explain.

A phrase can only be frequent if every shorter phrase inside it is. The search
uses that rule level by level:

1. *Candidates.* Tasks count hashed runs of words, Spark adds the counts up, and
   those that reach the threshold set a bit in a map of fixed size. Longer runs
   are only counted where all their parts have their bits set. Two runs can share
   a bit, so a candidate may turn out rare, but no frequent phrase is lost.
2. *Counts.* The candidates are put into double-array tries, built in tasks and
   of bounded size; each in turn is sent to the texts. There, all positions of a text
   advance through the trie together, one word at a time, and the states they
   reach are counted in place. The sums of all tasks are the exact frequencies.

Scores compare a phrase with its two parts at the weakest cut, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import read_documents
from tickflow.llm.words import LOWER, Words, mix, parts, split_words
from tickflow.session import configure, materialize

LONGEST = 5
FEWEST = 100
#: A phrase goes if a longer one that contains it has at least this percentage of its frequency.
ABSORBED = 100
MOST_PER_LANGUAGE = 2000
#: The map of frequent runs has 2**27 bits, 16 MB, whatever the size of the corpus.
MAP_BITS = 27
#: A trie of so many phrases takes about 50 MB in a task.
TRIE_PHRASES = 1_500_000
#: Texts of about this size are searched for new candidates at a time.
NAMED_BYTES = 2 << 20
#: About as many names of candidates are held by a task.
HELD_PHRASES = 500_000
#: The counts of so many states are added up together.
SHARD_STATES = 1 << 16
#: Hashes that a task holds before it sends their counts.
HELD = 1 << 22

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[0x20, 0x09]] = True
_NEXT = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Pieces:
    """Words of several texts, with how many words are left in the piece from each one on, and each text's language."""

    words: Words
    left: np.ndarray
    language: np.ndarray

    @classmethod
    def of(cls, part: pa.RecordBatch) -> "Pieces":
        words = split_words(part.column("text"), _BETWEEN, LOWER)
        breaks = np.zeros(len(words.data) + 1, dtype=np.int32)
        np.cumsum(_BREAK[words.data], out=breaks[1:])
        n = len(words.start)
        new = np.ones(n + 1, dtype=bool)
        new[1:-1] = np.diff(breaks[words.start]) > 0
        new[words.first] = True
        heads = np.flatnonzero(new)
        left = np.repeat(heads[1:], np.diff(heads)) - np.arange(n)
        return cls(words, left, mix(part.column("language").to_numpy().astype(np.uint64)))

    def codes(self) -> np.ndarray:
        """A hash of each word and its language."""
        return mix(self.words.hashes() + self.language[self.words.text_of_word()])

    def runs(self, frequent: np.ndarray | None, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, hashes) of all runs whose parts may be frequent; ``frequent`` has the bits of sizes up to ``known``."""
        each = self.words.hashes()
        at, codes = np.arange(len(each)), self.codes()
        for size in range(1, longest + 1):
            if size > 1:
                on = passed[at + 1] & (self.left[at] >= size)
                at = at[on]
                codes = mix(codes[on] * _NEXT + each[at + size - 1])
            if size <= known:
                bit = codes >> np.uint64(64 - MAP_BITS)
                on = frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                at, codes = at[on], codes[on]
            yield size, at, codes
            passed = np.zeros(len(each) + 1, dtype=bool)
            passed[at] = True


def _sent(codes: list[np.ndarray], slices: int) -> pa.RecordBatch:
    """Distinct 32-bit codes with their counts, cut into slices of the code space."""
    distinct, counts = np.unique(np.concatenate(codes), return_counts=True)
    cuts = np.searchsorted(distinct, np.arange(slices + 1, dtype=np.uint64) * np.uint64((1 << 32) // slices))
    some = np.flatnonzero(np.diff(cuts))
    packed = lambda values, kind: pa.array([values[cuts[k] : cuts[k + 1]].astype(kind).tobytes() for k in some], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(some), packed(distinct, np.uint32), packed(counts, np.uint32)], ["slice", "codes", "counts"])


def frequent_runs(texts: DataFrame, fewest: int, longest: int, slices: int) -> np.ndarray:
    """The bit map of all runs of up to ``longest`` words that may occur ``fewest`` times. ``slices`` is a power of two."""
    found = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    width = len(found) // slices
    known = 0
    for upto in sorted({1, min(2, longest), longest}):
        shared = texts.sparkSession.sparkContext.broadcast(found)

        def count(batches: Iterator[pa.RecordBatch], known: int = known, upto: int = upto, shared=shared) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for part in parts(batch, "text"):
                    for k, _, codes in Pieces.of(part).runs(shared.value, known, upto):
                        if k > known:
                            held.append((codes >> np.uint64(32)).astype(np.uint32))
                            size += len(codes)
                    if size > HELD:
                        yield _sent(held, slices)
                        held, size = [], 0
            if size:
                yield _sent(held, slices)

        def add(table: pa.Table) -> pa.Table:
            joined = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=np.uint32)
            codes, inverse = np.unique(joined("codes"), return_inverse=True)
            often = codes[np.bincount(inverse, joined("counts")) >= fewest]
            bits = np.zeros(width * 8, dtype=bool)
            bits[(often >> np.uint32(32 - MAP_BITS)) % np.uint32(width * 8)] = True
            return pa.table({"slice": table.column("slice")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

        counted = texts.mapInArrow(count, "slice long, codes binary, counts binary")
        for row in counted.groupBy("slice").applyInArrow(add, "slice long, bits binary").toLocalIterator():
            found[row["slice"] * width : (row["slice"] + 1) * width] |= np.frombuffer(row["bits"], dtype=np.uint8)
        known = upto
    return found


def _packed(phrases: list[bytes], codes: np.ndarray, languages: list[str], slices: int) -> pa.RecordBatch:
    """The phrases as one text for each slice and language, a line each."""
    held: dict[tuple[int, str], list[bytes]] = {}
    for phrase, part, language in zip(phrases, (codes % np.uint64(slices)).tolist(), languages):
        held.setdefault((part, language), []).append(phrase)
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in held], pa.int64()), pa.array([lang for _, lang in held], pa.string()),
                                       pa.array([b"\n".join(own) for own in held.values()], pa.binary())], ["slice", "lang", "phrases"])


def _distinct(table: pa.Table) -> pa.Table:
    phrases = sorted({phrase for own in table.column("phrases").to_pylist() for phrase in own.split(b"\n")})
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string())})


def candidate_phrases(texts: DataFrame, frequent: np.ndarray, longest: int, slices: int) -> DataFrame:
    """(lang, phrase) of every run of at least two words that may be frequent, and of all single words in them.

    Each task names a candidate once. As frequent phrases are known to most tasks, they
    travel packed, and one task for each slice and language tells them apart.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        phrases, found, languages = [], [], []
        for batch in batches:
            for part in parts(batch, "text", NAMED_BYTES):
                pieces = Pieces.of(part)
                words, raw = pieces.words, pieces.words.data.tobytes()
                sizes, at, codes = zip(*pieces.runs(shared.value, longest, longest))
                size = np.repeat(sizes, [len(a) for a in at])
                at, codes = np.concatenate(at), np.concatenate(codes)
                codes, index = np.unique(codes[size > 1], return_index=True)
                new = np.append(seen, 0)[np.searchsorted(seen, codes)] != codes
                at, size, codes = at[size > 1][index[new]], size[size > 1][index[new]], codes[new]
                seen = np.sort(np.concatenate([seen, codes]))
                phrases += [b" ".join([raw[s:e] for s, e in zip(words.start[k : k + n].tolist(), words.end[k : k + n].tolist())]) for k, n in zip(at.tolist(), size.tolist())]
                found.append(codes)
                languages += part.column("lang").take(pa.array(words.text_of_word()[at])).to_pylist()
                if len(phrases) > HELD_PHRASES:
                    yield _packed(phrases, np.concatenate(found), languages, slices)
                    phrases, found, languages = [], [], []
        if phrases:
            yield _packed(phrases, np.concatenate(found), languages, slices)

    phrases = materialize(texts.mapInArrow(name, "slice long, lang string, phrases binary").groupBy("slice", "lang").applyInArrow(_distinct, "lang string, phrase string"))
    return phrases.unionByName(phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct())


class Trie:
    """A double-array trie: from a state, ``word`` leads to ``base[state] + word`` if ``owner`` there is the state.

    ``vocabulary`` has the sorted hashes of the words with their language, ``number`` the number of
    each; the state of a single word is its number. Words that follow many others have low
    numbers, which keeps the ways out of a state close together.
    """

    def __init__(self, vocabulary: np.ndarray, number: np.ndarray, base: np.ndarray, owner: np.ndarray):
        self.vocabulary, self.number, self.base, self.owner = vocabulary, number, base, owner

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word; 0 for words that the trie does not have."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.number[at], 0)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next states; 0 where there is none."""
        at = self.base[states] + words
        return np.where((words > 0) & (self.owner[at] == states), at, 0)

    @classmethod
    def build(cls, words: np.ndarray, sequences: np.ndarray) -> tuple["Trie", np.ndarray]:
        """The trie of the rows of ``sequences``, places in ``words`` filled up with -1, and the state that each row ends in."""
        many = len(words) + 1
        number = np.zeros(many, dtype=np.int32)  # the last place stands for -1
        number[np.argsort(-np.bincount(sequences[:, 1:].ravel() + 1, minlength=many)[1:], kind="stable")] = np.arange(1, many)
        sequences = number[sequences].astype(np.int64)
        ends = sequences[:, 0].copy()  # nodes; those of single words come first
        parent, word, nodes = [], [], many
        for column in sequences.T[1:]:
            on = np.flatnonzero(column)
            edges, inverse = np.unique(ends[on] * many + column[on], return_inverse=True)
            parent.append(edges // many)
            word.append(edges % many)
            ends[on] = nodes + inverse
            nodes += len(edges)
        parent, word = (np.concatenate([np.zeros(0, dtype=np.int64), *of]) for of in (parent, word))
        # The children of one parent lie together, by rising word. Large families choose their places first.
        heads = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(np.append(heads, len(parent)))
        place, base_of = np.zeros(len(parent), dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        free = np.ones(3 * many + 2 * len(parent), dtype=bool)
        free[:many] = False
        top, random = many, np.random.default_rng(1)
        for k in np.argsort(-sizes, kind="stable"):
            if sizes[k] == 1:
                break
            family = word[heads[k] : heads[k] + sizes[k]]
            bases = random.integers(many - family[0], top - family[0] + 1, 200)
            if top + many >= len(free):
                free = np.concatenate([free, np.ones(len(free), dtype=bool)])
            for few in (family[:1], family[1:4], family[4:20], family[20:]):
                bases = bases[free[bases[:, None] + few].all(axis=1)]
            base = bases.min() if len(bases) else top - family[0]
            free[base + family] = False
            place[heads[k] : heads[k] + sizes[k]] = base + family
            base_of[parent[heads[k]]] = base
            top = max(top, int(base + family[-1]) + 1)
        single = heads[sizes == 1]
        place[single] = np.flatnonzero(np.append(free, np.ones(len(single), dtype=bool)))[: len(single)]
        base_of[parent[single]] = place[single] - word[single]
        state = np.concatenate([np.arange(many), place])
        last = int(state.max()) + 1
        base, owner = np.zeros(last + many, dtype=np.int32), np.full(last + many, -1, dtype=np.int32)
        base[state] = base_of
        owner[place] = state[parent]
        return cls(words, number[:-1], base, owner), state[ends]


_TRIE = "block long, lang string, phrase string, state long, vocabulary binary, number binary, base binary, owner binary"
_ARRAYS = {"vocabulary": np.uint64, "number": np.int32, "base": np.int32, "owner": np.int32}


def _build(table: pa.Table) -> pa.Table:
    """One block's phrases with their states, and a last row with the trie."""
    words = split_words(table.column("phrase"), _BETWEEN)
    sizes = np.diff(words.first)
    language = mix(table.column("language").to_numpy().astype(np.uint64))
    vocabulary, numbers = np.unique(mix(words.hashes() + np.repeat(language, sizes)), return_inverse=True)
    sequences = np.full((table.num_rows, int(sizes.max())), -1)
    sequences[words.text_of_word(), np.arange(len(numbers)) - np.repeat(words.first[:-1], sizes)] = numbers
    trie, states = Trie.build(vocabulary, sequences)
    arrays = {name: pa.array([None] * table.num_rows + [getattr(trie, name).tobytes()], pa.binary()) for name in _ARRAYS}
    longer = lambda name: pa.array([*table.column(name).to_pylist(), None], pa.string())
    return pa.table({"block": pa.array([table.column("block")[0].as_py()] * (table.num_rows + 1), pa.int64()), "lang": longer("lang"),
                     "phrase": longer("phrase"), "state": pa.array(np.append(states, -1)), **arrays})


def _summed(table: pa.Table) -> pa.Table:
    """The counts of all tasks for one range of states, added up."""
    states, counts = (np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=np.int64) for name in ("states", "counts"))
    low = states.min()
    total = np.zeros(int(states.max() - low) + 1, dtype=np.int64)
    np.add.at(total, states - low, counts)
    some = np.flatnonzero(total)
    return pa.table({"state": some + low, "count": total[some]})


def _visits(texts: DataFrame, trie: Trie, longest: int) -> DataFrame:
    """(state, count) of all states that the positions of the texts reach."""
    shared = texts.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        counts = np.zeros(len(trie.owner), dtype=np.int64)
        for batch in batches:
            for part in parts(batch, "text"):
                pieces = Pieces.of(part)
                word = trie.numbers(pieces.codes())
                at = np.flatnonzero(word)
                state = word[at]
                for size in range(1, longest + 1):
                    reached, often = np.unique(state, return_counts=True)
                    counts[reached] += often
                    on = pieces.left[at] > size
                    at, state = at[on], state[on]
                    state = trie.step(state, word[at + size])
                    at, state = at[state > 0], state[state > 0]
        some = np.flatnonzero(counts)
        shards, at = np.unique(some // SHARD_STATES, return_index=True)
        packed = lambda values: pa.array([own.tobytes() for own in np.split(values, at[1:])][: len(shards)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(shards), packed(some), packed(counts[some])], ["shard", "states", "counts"])

    return texts.mapInArrow(count, "shard long, states binary, counts binary").groupBy("shard").applyInArrow(_summed, "state long, count long")


def count_phrases(texts: DataFrame, phrases: DataFrame, longest: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """(lang, phrase, count): how often the given phrases occur, exactly."""
    blocks = phrases.count() // trie_phrases + 1
    dealt = phrases.withColumn("block", F.pmod(F.xxhash64("lang", "phrase"), F.lit(blocks))).withColumn("language", F.xxhash64("lang"))
    built = materialize(dealt.groupBy("block").applyInArrow(_build, _TRIE))
    named = built.where("phrase is not null").select("block", "state", "lang", "phrase")
    sums = named.select("block", "state", F.lit(0).cast("long").alias("count")).where("false")
    for block in range(blocks):
        row = built.where((F.col("block") == block) & F.col("phrase").isNull()).first()
        if row is not None:
            trie = Trie(*(np.frombuffer(row[name], dtype=kind) for name, kind in _ARRAYS.items()))
            sums = sums.unionByName(materialize(_visits(texts, trie, longest).withColumn("block", F.lit(block).cast("long"))))
    return named.join(sums, ["block", "state"]).select("lang", "phrase", "count")


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, n): the number of words of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(np.diff(split_words(part.column("text"), _BETWEEN).first))], ["lang", "n"])

    return texts.mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(counted: DataFrame, totals: DataFrame, fewest: int, absorbed: int = ABSORBED) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the frequent phrases of several words that no longer one absorbs."""
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    often = counted.where((F.col("count") >= fewest) & F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("count").alias("a"), words.alias("words"))
    size = F.size("words")
    inner = (often.where(size > 2).select("lang", "a", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = often.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    cuts = (alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size).alias("right")))
    of = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    score = F.expr("1000 * cast(a as decimal(38,0)) * n div (cast(l as decimal(38,0)) * r)")
    return (cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
            .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fewest: int = FEWEST, longest: int = LONGEST,
                 absorbed: int = ABSORBED, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The phrases of 2 to ``longest`` words that occur at least ``fewest`` times in their language, with their scores.

    Returns (lang, phrase, a, l, r, n, score): frequencies of the phrase, of its
    parts left and right of the weakest cut, number of words of the language, and
    1000 * a * n / (l * r) rounded down. Phrases do not cross punctuation or line
    ends; A to Z count as a to z. A null text has no words, a null language is "und".
    Repeated rows count each time; the columns besides text and language are ignored. On
    much larger corpora ``fewest`` should grow with the corpus: the number of
    candidates, and with it that of the tries, is in proportion to words over ``fewest``.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang")).withColumn("language", F.xxhash64("lang"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slices = 1 << max(3, (size // (4 * HELD)).bit_length())
    frequent = frequent_runs(texts, fewest, longest, slices)
    counted = materialize(count_phrases(texts, materialize(candidate_phrases(texts, frequent, longest, slices)), longest, trie_phrases))
    return score_phrases(counted, count_words(texts), fewest, absorbed)


def phrases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 highest-scoring phrases of each language."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = mine_phrases(read_documents(configure(spark), data_dir)).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= MOST_PER_LANGUAGE).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
