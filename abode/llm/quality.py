"""Rule-based quality filtering with a learned decision list.

Statistics of whole texts are computed with Spark expressions. From labelled rows, sequential covering learns ordered
rules such as ``symbol_share > 0.05 and word_length > 7``: a rule grows by the threshold that separates best, is pruned
on rows it has not seen, and takes the rows it covers out before the next one. The rules become one chain of
conditional expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abode.llm.texts import text_of

SYMBOLS = "[#*$%&|<>]"
#: Statistics that rules may test, each a share or a mean, so that long and short texts compare.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "repeat_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "distinct_share": "n_distinct_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / n_words",
    "digit_share": "n_digits / word_chars",
    "words": "n_words",
}


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text; words are runs without ASCII white space, null counts as the empty text.

    ``n_repeat_words`` are the words covered by windows of three words that occur twice or more in the text. The
    windows are sorted by hash inside the row, so equal ones stand side by side whatever the length of the text.
    """
    count = lambda chars: F.length("text") - F.length(F.regexp_replace("text", f"{chars}+", ""))
    is_word = lambda x: x != ""
    df = docs.select(F.col(key), text_of(text).alias("text"))
    df = df.select(
        key, F.filter(F.split("text", r"[ \t-\r]+"), is_word).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias("lines"),
        count(SYMBOLS).alias("n_symbols"), count("[A-Z]").alias("n_capitals"), count("[!?]").alias("n_marks"),
        count("[0-9]").alias("n_digits"))
    df = df.select(
        key, "n_symbols", "n_capitals", "n_marks", "n_digits", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    at = lambda i: F.get("hashes", i)
    window = lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("hash"), i.alias("at"))
    places = F.when(F.col("n_words") < 3, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.greatest(F.col("n_words") - 3, F.lit(0))))
    df = df.withColumn("n_distinct_words", F.size(F.array_distinct("hashes")))
    df = df.withColumn("windows", F.sort_array(F.transform(places, window))).drop("hashes")
    hash_at = lambda i: F.get("windows", i)["hash"]
    again = F.filter("windows", lambda x, i: (
        x["hash"].eqNullSafe(hash_at(i - 1)) | x["hash"].eqNullSafe(hash_at(i + 1))))
    df = df.withColumn("repeated", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("windows")
    covered = F.aggregate(
        "repeated", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct((a["n"] + x + 3 - F.greatest(a["end"], x)).alias("n"), (x + 3).alias("end")),
        lambda a: a["n"])
    df = df.withColumn("n_repeat_words", covered).drop("repeated")
    # A filter on the result must not be pushed down into these expressions, which would then be computed once for each
    # mention. It stops at a generator.
    row = F.struct(key, *(F.col(c).cast("long").alias(c) for c in df.columns if c != key))
    return df.select(F.inline(F.array(row)))


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold for a text to be rejected: (feature, above or below, value)."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        """The rule as a Spark condition; a feature without a value (no words) does not hold."""
        out = F.lit(True)
        for feature, above, value in self.tests:
            share = F.expr(FEATURES[feature].replace(" / ", " / nullif(") + ", 0)" * (" / " in FEATURES[feature]))
            out = out & F.coalesce(share > value if above else share <= value, F.lit(False))
        return out

    def holds(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        out = np.ones(len(x), bool)
        for feature, above, value in self.tests:
            column = x[:, names.index(feature)]
            out &= column > value if above else column <= value
        return out


def best_test(x: np.ndarray, bad: np.ndarray, names: list[str], cuts: int = 64) -> tuple[float, tuple | None]:
    """The threshold with the highest information gain for the rejected class, and that gain."""
    best, found = 1e-9, None
    before = np.log2(max(bad.sum(), 1e-9) / len(bad))
    for k, name in enumerate(names):
        column = x[:, k]
        for value in np.unique(np.quantile(column, np.linspace(0, 1, cuts + 1)[:-1], method="lower")):
            for above in (True, False):
                inside = column > value if above else column <= value
                p, n = (inside & bad).sum(), inside.sum()
                if p and (gain := p * (np.log2(p / n) - before)) > best:
                    best, found = gain, (name, above, float(value))
    if found:  # between the values it parts, so that neither side is tied to the rows seen
        name, above, value = found
        higher = x[:, names.index(name)][x[:, names.index(name)] > value]
        found = name, above, value if not len(higher) else (value + float(higher.min())) / 2
    return best, found


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.95, most: int = 16,
                least: int = 5) -> list[Rule]:
    """An ordered list of rules that reject bad rows, by sequential covering.

    Two thirds of the rows grow a rule and the rest prune it: tests are dropped from its end while that does not lower
    its precision there. Learning ends when a rule is not precise enough on the rows that pruned it, covers fewer than
    ``least`` of them, or ``most`` rules are found.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(0).random(len(x)) < 1 / 3
    left = np.ones(len(x), bool)
    while len(rules) < most:
        grow, prune = left & ~part, left & part
        if not bad[grow].any() or not bad[prune].any():
            break
        tests, inside = [], grow.copy()
        while not bad[inside].all() and len(tests) < 5:
            _, test = best_test(x[inside], bad[inside], names)
            if test is None:
                break
            tests.append(test)
            inside &= Rule((test,)).holds(x, names)
        score = {}
        for n in range(1, len(tests) + 1):
            hit = Rule(tuple(tests[:n])).holds(x, names) & prune
            score[n] = ((bad & hit).sum() + 1) / (hit.sum() + 2)
        if not score:
            break
        rule = Rule(tuple(tests[:max(score, key=lambda n: (score[n], -n))]))
        hit = rule.holds(x, names)
        seen = hit & prune
        if seen.sum() < least or bad[seen].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, **options) -> list[Rule]:
    """Learn rules from documents with a ``quality`` label (0: reject).

    At most ``most_rows`` labelled rows are used, picked by a hash of their id: their statistics fit the Spark driver
    whatever the size of the tables. Without labels of both kinds there are no rules.
    """
    picked = (labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    names = list(FEATURES)
    numbers = text_statistics(chosen).join(F.broadcast(picked), "doc_id").filter("n_words > 0").select(
        "doc_id", "quality", *(F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()))
    rows = sorted(map(tuple, numbers.collect()))
    if not rows:
        return []
    table = np.array([r[1:] for r in rows], float)
    return learn_rules(table[:, 1:], table[:, 0] == 0, names, **options)


def judge(docs: DataFrame, rules: list[Rule], key: str = "doc_id") -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed``: under 50 words, or over half of the words in repeated windows. ``rule`` is the number of the
    first learned rule that rejects the text, else null. ``kept``: neither. Null and empty texts have no words and
    fail; repeated rows are judged each; an empty table gives an empty result; columns
    other than ``key`` and ``text`` are ignored.
    """
    stats = text_statistics(docs, key)
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        verdict = F.when(rule.column(), F.lit(number)).otherwise(verdict)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (stats.withColumn("base_failed", failed).withColumn("rule", verdict)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
