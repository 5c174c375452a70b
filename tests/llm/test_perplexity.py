"""The language model against a plain version of the same estimates, and the bands it leads to."""

import math
import random
from collections import Counter, defaultdict

from tickflow.llm import perplexity
from tickflow.session import configure


def _plain_model(texts):
    """A function (gram of characters) -> probability, estimated with dictionaries."""
    padded = ["\n" * (perplexity.ORDER - 1) + t for t in texts]
    counts = [Counter(t[k:k + perplexity.ORDER] for t in padded for k in range(len(t) - perplexity.ORDER + 1))]
    for _ in range(perplexity.ORDER - 1):
        counts.append(Counter(gram[1:] for gram in counts[-1]))
    levels = []
    for seen in reversed(counts):
        n = [sum(c == k for c in seen.values()) + 0.5 for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]
        total, freed = defaultdict(int), defaultdict(float)
        for gram, c in seen.items():
            total[gram[:-1]] += c
            freed[gram[:-1]] += off[min(c, 3)]
        levels.append((seen, off, total, freed))

    def probability(gram, order=perplexity.ORDER):
        if not order:
            return 1 / 4096
        seen, off, total, freed = levels[order - 1]
        gram = gram[-order:]
        lower = probability(gram, order - 1)
        if not total.get(gram[:-1]):
            return lower
        c = seen.get(gram, 0)
        return (c - off[min(c, 3)] + freed[gram[:-1]] * lower) / total[gram[:-1]]
    return probability


def test_scores_equal_a_plain_model_of_the_other_half(spark):
    draw = random.Random(7)
    texts = ["".join(draw.choice("abcdé жд.\n") for _ in range(draw.randint(0, 90))) for _ in range(60)] + ["", None, "語" * 9, "x", "x"]
    docs = configure(spark).createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    half = {r.id: r.half for r in perplexity._texts(docs, "doc_id", "text", "lang").collect()}
    models = [_plain_model([t or "" for k, t in enumerate(texts) if half[k] == h]) for h in (0, 1)]
    rows = {r.doc_id: r for r in perplexity.score_perplexity(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        padded = "\n" * (perplexity.ORDER - 1) + (text or "").replace("語", chr(ord("語") % 4096))
        expected = -sum(math.log(models[1 - half[k]](padded[i:i + perplexity.ORDER])) for i in range(len(text or "")))
        assert math.isclose(rows[k].log_perplexity * max(len((text or "").split()), 1), expected, rel_tol=1e-4, abs_tol=1e-4), text


def test_probabilities_after_a_context_add_up_to_at_most_one(spark):
    docs = configure(spark).createDataFrame([(k, f"the cat {k} sat on the mat") for k in range(40)], "doc_id long, text string").selectExpr("*", "'en' as lang")
    model, chars = perplexity.train_model(perplexity._texts(docs, "doc_id", "text", "lang"))
    sums = model.groupBy((model.gram / 4096).cast("long")).sum("p0", "p1").toPandas()
    assert chars == sum(len(f"the cat {k} sat on the mat") for k in range(40))
    assert sums["sum(p0)"].between(0, 1 + 1e-9).all() and sums["sum(p1)"].between(0, 1 + 1e-9).all()


def test_both_ends_of_the_band_reject(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("aeiou" if k % 2 else "bdlmnrst") for k in range(6)) for _ in range(300)]
    often = [12] * 12 + [1] * 288
    running = [" ".join(draw.choices(words, often, k=200)) for _ in range(200)]
    # Made up for the test: letters that no other text uses, and a text of nothing but the commonest words.
    gibberish = " ".join("".join(chr(draw.randint(0x430, 0x44F)) for _ in range(6)) for _ in range(200))
    common = " ".join(draw.choices(words[:12], k=60))
    rows = [(k, t, "en") for k, t in enumerate([*running, gibberish, common])]
    docs = configure(spark).createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r for r in perplexity.judge_quality(docs).collect()}
    middle = sorted(kept[k].log_perplexity for k in range(200))[100]
    assert sum(kept[k].kept for k in range(200)) >= 198
    assert not kept[200].kept and not kept[200].base_failed and kept[200].log_perplexity > middle
    assert not kept[201].kept and not kept[201].base_failed and kept[201].log_perplexity < middle


def test_texts_are_dealt_out_once(spark):
    docs = configure(spark).createDataFrame([(k, f"the cat {k} sat on the mat", "en") for k in range(40)], "doc_id long, text string, lang string")
    scored = perplexity.score_perplexity(docs)
    assert len(scored.collect()) == 40
    assert "ReusedExchange" in scored._jdf.queryExecution().executedPlan().toString()
