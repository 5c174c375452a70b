"""Line removal, phrases and resampling against plain Python versions, over small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import lines, phrases, resampling
from tickflow.llm.cuckoo import CuckooFilter
from tickflow.session import configure, scratch_dir

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)


def table(spark, rows):
    """Documents of (id, text, language), with columns named like those the operators make."""
    full = [(*row, "clash", "clash", 1) for row in rows]
    return configure(spark).createDataFrame(full, "doc_id long, text string, lang string, id string, doc string, row int").repartition(3)


# ---------------------------------------------------------------- lines

def _line_rows(seed=1, n=60):
    draw = random.Random(seed)
    stock = [f"Shared line number {k} é" for k in range(12)] + ["short", "123456789", "1234567890", "", "  \t", "éééééééééé", "\x0bedge line here\r"]
    text = lambda: "\n".join(draw.choice(["", " ", "\t"]) + draw.choice([str.upper, str.lower, str])(draw.choice(stock) if draw.random() < 0.7 else f"own line {draw.random()}")
                             + draw.choice(["", " \r"]) for _ in range(draw.randrange(9)))
    rows = [(k, text()) for k in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "\n"), (n + 3, "\n".join(["Shared line number 1 é"] * 3000)), (None, "Shared line number 2 é\nonly null\nonly null"), (7, "Shared line number 3 é")]


def _dropped_lines(rows, shortest=10):
    """Per row: kept text, lines, dropped lines."""
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    place = lambda k: math.inf if k is None else k
    for k, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(place(k))
    out = []
    for k, text in rows:
        own = (text or "").split("\n")
        keep = [line for line in own if len(key(line)) < shortest or min(holders[key(line)]) == place(k)]
        out.append((k, "\n".join(keep), len(own), len(own) - len(keep)))
    return Counter(out)


@pytest.mark.parametrize("shard_keys", [20, 1_000_000])
def test_repeated_lines(spark, shard_keys):
    rows = _line_rows()
    out = lines.drop_repeated_lines(table(spark, [(*r, "en") for r in rows]), shard_keys=shard_keys)
    expected = _dropped_lines(rows)
    assert Counter(map(tuple, out.collect())) == expected
    assert any(gone for *_, gone in expected)


def test_lines_come_back_when_documents_go(spark):
    rows = _line_rows(2)
    index = lines.LineIndex(spark, scratch_dir(spark, "index"), shard_keys=30)
    loads = [rows[30:], rows[:30]]  # smaller ids come later and take their lines over
    for k, load in enumerate(loads):
        index.add(table(spark, [(*r, "en") for r in load]), f"load-{k}")
    index.add(table(spark, [(*r, "en") for r in loads[1]]), "load-1")  # a load that is repeated counts once
    everything = table(spark, [(*r, "en") for r in rows])
    cut = lambda docs: Counter(map(tuple, lines.drop_lines(docs, index.dropped()).collect()))
    assert cut(everything) == _dropped_lines(rows)
    gone = {k for k, _ in rows if k is not None and k % 3 == 0}
    changed = index.remove(table(spark, [(k, None, None) for k in gone]), "removal")
    left = [r for r in rows if r[0] not in gone]
    assert cut(table(spark, [(*r, "en") for r in left])) == _dropped_lines(left)
    assert changed.where(F.col("doc").isin(sorted(gone))).isEmpty() and not changed.where("not dropped").isEmpty()
    index.remove(table(spark, [(k, None, None) for k, _ in left]), "rest")
    assert index.dropped().isEmpty()
    filters = [CuckooFilter.loads(r["filter"], r["rows"]) for r in index.store.read("line_filters", spark.createDataFrame([], "shard long, filter binary, rows long").schema).collect()]
    assert filters and not any(t.any() for f in filters for t in f.tables)


def test_cuckoo_filter_holds_its_members():
    keys = np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 60_000)
    own = CuckooFilter.sized(20_000)  # too small on purpose, so that it needs further tables
    own.add(keys[:40_000])
    assert len(own.tables) > 1 and own.has(keys[:40_000]).all() and own.has(keys[40_000:]).mean() < 0.01
    own = CuckooFilter.loads(*own.dumps())
    own.remove(keys[:20_000])
    assert own.has(keys[20_000:40_000]).all() and own.has(keys[:20_000]).mean() < 0.01
    own.remove(keys[20_000:40_000])
    assert not any(t.any() for t in own.tables)


# ---------------------------------------------------------------- phrases

def _phrases(rows, fewest, absorbed=100, longest=5):
    """{(language, phrase): (a, l, r, n, score)} by counting every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for k in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[k:k + size])] += 1
    out = {}
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if a >= fewest and len(p) > 1}
        inside = {}
        for p, a in often.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k:k + size]] = max(a, inside.get(p[k:k + size], 0))
        for p, a in often.items():
            if 100 * inside.get(p, 0) < absorbed * a:
                score, _, left, right = min((1000 * a * total[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                out[lang, " ".join(p)] = (a, left, right, total[lang], score)
    return out


@pytest.mark.parametrize("trie_phrases", [15, 1_000_000])
def test_phrases(spark, trie_phrases):
    draw = random.Random(5)
    stock = ["new york", "the quick Brown fox jumps", "a b c d e f", "é ü", "the", "of", "x\x01y", "12 %", "at\tthe end"]
    text = lambda: "".join(draw.choice(stock) + draw.choice([" ", " ", "  ", ". ", "\n", ",", "\t", "\x0b"]) for _ in range(draw.randrange(60)))
    rows = [(k, text(), draw.choice(["en", "en", "fr", None, "und"])) for k in range(120)] + [(1, None, "en"), (None, "", None), (2, "the " * 5000, "fr")]
    for absorbed in (100, 60):
        found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.mine_phrases(table(spark, rows), fewest=9, absorbed=absorbed, trie_phrases=trie_phrases).collect()}
        assert found == _phrases(rows, 9, absorbed) and len(found) > 50


def test_phrase_scores_of_huge_counts_are_exact(spark):
    a, left, right, n = 10**13 + 7, 10**13 + 9, 10**13 + 11, 10**15 + 3
    counted = spark.createDataFrame([("en", "x y", a), ("en", "x", left), ("en", "y", right)], "lang string, phrase string, count long")
    assert phrases.score_phrases(counted, spark.createDataFrame([("en", n)], "lang string, n long"), 1).first().score == 1000 * a * n // (left * right)


# ---------------------------------------------------------------- resampling

def _resampled(rows, targets, longest=1, percent=10, fewest=20, buckets=10_000, seed=2024):
    def found(text):
        words = PLAIN.findall(lower(text or ""))
        runs = [" ".join(words[k:k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(b for text in texts for b in found(text)[1]) for texts in ([text for _, text in rows], targets))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    out = []
    for k, text in rows:
        n, own = found(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        out.append([k, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= fewest), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 35), (1, 100), (1, 0)])
def test_resampling(spark, longest, percent):
    draw = random.Random(8)
    words = lambda n: " ".join(draw.choice(["Alpha", "béta", "gamma", "delta-one", "x" * 60, "42"]) + str(draw.randrange(30)) for _ in range(n))
    rows = [(k, words(draw.randrange(60))) for k in range(300)] + [(300, None), (301, ""), (None, words(40)), (None, words(50)), (5, "same " * 30), (5, "same " * 30)]
    targets = [words(30) for _ in range(5)] + [None, ""]
    items = spark.createDataFrame([(t,) for t in targets], "text string")
    out = resampling.resample_documents(table(spark, [(*r, "en") for r in rows]), items, longest_run=longest, percent=percent)
    assert Counter(map(tuple, out.collect())) == _resampled(rows, targets, longest, percent)


def test_bracket_is_widened_until_it_holds_the_cutoff(spark):
    scored = spark.range(5_000).selectExpr("id", "pmod(id * 7919, 501) as score")
    for wanted in (1, 499, 2_500, 5_000):
        got = {r["rank"]: r.id for r in resampling.draw_highest(scored, wanted, accuracy=20).collect()}
        expected = sorted(range(5_000), key=lambda k: (-(k * 7919 % 501), k))[:wanted]
        assert [got[k + 1] for k in range(wanted)] == expected and len(got) == wanted


def test_empty_tables(spark):
    none = table(spark, [(1, "x", "en")]).limit(0)
    assert lines.drop_repeated_lines(none).isEmpty() and phrases.mine_phrases(none).isEmpty()
    assert resampling.resample_documents(none, none).isEmpty()
    wordless = table(spark, [(1, None, None), (2, " ", "en")])
    assert phrases.mine_phrases(wordless).isEmpty() and resampling.resample_documents(wordless, none).count() == 2
