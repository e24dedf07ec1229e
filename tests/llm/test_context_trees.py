"""Context-tree scores against trees that are walked node by node, and on texts held out."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from abode.llm.context_trees import DEPTH, score_documents

SCHEMA = "doc_id long, text string, known string"


def words_of(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def bits(text):
    """(context, nearest byte first; decision; bit) of every binary decision in a text."""
    data = b" " + b" ".join(words_of(text))
    for k, byte in enumerate(data[1:], 1):
        context = data[max(0, k - DEPTH):k][::-1].ljust(DEPTH, b"\0")
        for step in range(8):
            yield context, (byte | 256) >> (8 - step), byte >> (7 - step) & 1


def plain_scores(rows, learn):
    learned = Counter(w for i, text, _ in rows if learn(i) for w in words_of(text))
    counts, below = {}, {}
    times = Counter()
    for i, text, _ in rows:
        for b, n in Counter(bits(text)).items():
            times[b] += n * learn(i)
    for (context, decision, bit), n in times.items():
        for d in range(DEPTH + 1):
            counts.setdefault((context[:d], decision), [0, 0])[bit] += n
            if d:
                below.setdefault((context[:d - 1], decision), set()).add((context[:d], decision))

    def estimate(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weights = {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        own = estimate(*counts[node])
        if len(node[0]) < DEPTH:
            rest = sum(weights[c] for c in below[node])
            own = max(own, rest) + math.log1p(math.exp(-abs(own - rest))) - math.log(2)
        weights[node] = own

    @cache
    def chance(context, decision, bit, d=0):
        node = context[:d], decision
        a, b = counts[node]
        own = ((b if bit else a) + .5) / (a + b + 1)
        if d == DEPTH:
            return own
        share = math.exp(estimate(a, b) - math.log(2) - weights[node])
        return share * own + (1 - share) * chance(context, decision, bit, d + 1)

    total, kinds = sum(learned.values()), len(learned)
    for i, text, _ in rows:
        tokens = words_of(text)
        yield (i, learn(i), len(tokens), sum(learned[w] > 0 for w in tokens), total,
               sum(math.log10((learned[w] + 1) / (total + kinds + 1)) for w in tokens),
               sum(math.log10(chance(*b)) for b in bits(text)))


# Made-up words of few letters share contexts; odd rows are null, empty, without words, repeated, long and beyond ASCII.
DRAW = random.Random(5)
ROWS = [(k, " ".join("".join(DRAW.choices("abcé", (5, 2, 1, 1), k=DRAW.randrange(1, 12))) for _ in range(20)), "clash")
        for k in range(30)]
ODD = [(40, None, ""), (41, "", ""), (42, " \t\n", ""), (42, "Ab a\x1cb aB\x0bab", ""), (42, "Ab a\x1cb aB\x0bab", ""),
       (44, "x" * 3000 + " " + "long " * 20_000, "")]


@pytest.mark.parametrize("rows,learn", [(ROWS + ODD, lambda i: i % 4 != 1), (ROWS[:3], lambda i: i < 0)], ids=["mixed", "nothing learned"])
def test_equals_plain_trees(spark, rows, learn):
    ids = [i for i, _, _ in rows if learn(i)]
    found = score_documents(spark.createDataFrame(rows, SCHEMA), F.col("doc_id").isin(ids))
    got = sorted(tuple(r)[:7] for r in found.collect())
    want = sorted(plain_scores(rows, learn))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    for g, w in zip(got, want):
        assert g[5:] == pytest.approx(w[5:], rel=1e-9)


def test_an_empty_table_has_no_scores(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_held_out_texts_are_told_from_scrambled_ones(spark):
    # Made-up words from a few parts: new words are spelled like known ones, until their letters are mixed.
    draw = random.Random(2)
    word = lambda: draw.choice(["re", "un", "in", "mis"]) + draw.choice("bcdfgklm") + draw.choice(["ation", "ing", "ed", "able"])
    texts = [(k, " ".join(word() + draw.choice(["", "s", "ly", "ness"]) for _ in range(40)), "") for k in range(60)]
    mixed = [(k + 100, " ".join("".join(draw.sample(w, len(w))) for w in text.split()), "") for k, text, _ in texts[50:]]
    rows = score_documents(spark.createDataFrame(texts + mixed, SCHEMA), F.col("doc_id") < 50).filter("not learned").collect()
    plain, scrambled = ([r["bits_per_byte"] for r in rows if (r["doc_id"] >= 100) == m] for m in (False, True))
    assert max(plain) < 2 < 3 < min(scrambled)


def test_words_are_told_by_the_words_before_them(spark):
    # Made-up texts in which one word always follows another; the last two hold the same words in other orders.
    draw = random.Random(3)
    pairs = ["ab cd", "ef gh", "ij kl", "mn op"]
    texts = [(k, " ".join(draw.choices(pairs, k=30)), "") for k in range(40)]
    asked = [(50, " ".join(pairs * 5), ""), (51, " ".join(" ".join(reversed(p.split())) for p in pairs * 5), "")]
    found = score_documents(spark.createDataFrame(texts + asked, SCHEMA), F.col("doc_id") < 50).filter("not learned").collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[50] > score[51] / 3
