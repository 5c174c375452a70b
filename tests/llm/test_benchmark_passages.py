"""Benchmark passages found by automata equal those found by comparing every window with every item."""

import random

import pytest

from tickflow.llm import decontamination


def _covered(words, items, window):
    """Places of words inside occurrences of an item's windows, and the items that occur."""
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        sought = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in sought:
                hit.update(range(k, k + size))
                names.add(name)
    return sorted(hit), sorted(names - {None})


@pytest.mark.parametrize("block_words", [100_000, 60])
def test_hits_equal_brute_force(spark, block_words):
    # Made-up texts of few different words, so that passages repeat, overlap and nest by chance.
    rng = random.Random(5)
    text = lambda n: [rng.choice(["a", "b", "été"]) for _ in range(n)]
    items = [(k if k % 7 else None, text(rng.choice([0, 2, 4, 5, 6, 9]))) for k in range(12)] + [(50, text(90)), (50, text(8)), (51, ["b"] * 30), (51, ["b"] * 30)]
    docs = [(k // 2, text(rng.choice([0, 1, 3, 8, 40]))) for k in range(40)]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame([(k, " ".join(w)) for k, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"), window=5, block_words=block_words).collect()
    got = sorted((r.doc_id, r.n_words, [p for s in r.spans for p in range(s.start, s.stop)], sorted(r["items"])) for r in found)
    assert got == sorted((k, len(w), *_covered(w, items, 5)) for k, w in docs)
