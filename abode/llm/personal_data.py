"""Finding and redacting personal data.

Four kinds have fixed patterns: e-mail addresses, IP addresses, card numbers and phone numbers with a country code. For
less regular kinds, generators propose every span that could be one, overlapping ones too. Boosted trees score the
spans by format and context, and a threshold per kind, calibrated for precision, selects those to redact.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from abode.llm.texts import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("access_key", "masked_email", "national_id", "national_phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
# A run of digits can only match from its first digit, so the look-behind changes no result; it keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Keys in base64 or of several parts, with the white space or sign around them as borders; padding ends a part.
JOINED_KEY = re.compile(
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/.=-]{20})[A-Za-z0-9_+/-]++(?:={0,2}\.++[A-Za-z0-9_+/-]++)*+"
    r"(?:={1,2}(?![A-Za-z0-9_+/=-]))?")
CANDIDATES = {
    "access_key": re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"),
    "masked_email": re.compile(
        r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.-]{0,40} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,40}"
        r"(?:(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z0-9-]{1,40})+"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
    "national_phone": re.compile(r"(?<![\w+.-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3,5}(?![\w-])"),
}
HINTS = {
    "access_key": re.compile(r"(?i)key|token|secret|passw|bearer|credential"),
    "masked_email": re.compile(r"(?i)mail|contact|write|reach"),
    "national_id": re.compile(r"(?i)ssn|social|security|identity|taxpayer"),
    "national_phone": re.compile(r"(?i)phone|tel|call|fax|mobile|cell"),
}
CONTEXT = 24


def digits(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number fits: every second digit from the right counts twice."""
    twice = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(twice)) % 10 == 0


def emails(text: str):
    """Spans of e-mail addresses, found from their ``@``; the same as searching the pattern from the left."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (found := EMAIL.match(text, start)):
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost non-overlapping matches of each fixed kind that pass its check; a failing match is not retried."""
    small = lambda part: len(part := part.lstrip("0")) < 4 and int(part or 0) < 256
    return {
        "email": list(emails(text)),
        "ip": [m.span() for m in IP.finditer(text) if all(map(small, m[0].split(".")))],
        "card": [m.span() for m in CARD.finditer(text)
                 if m.end() - m.start() > 15 and 16 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15],
    }


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    counts = [span.count(c) / len(span) for c in set(span)]
    is_digit = [c in string.digits for c in span]
    return [
        len(span), sum(is_digit) / len(span), -sum(p * math.log2(p) for p in counts),
        sum(a != b for a, b in zip(is_digit, is_digit[1:])) / len(span), sum(c.isupper() for c in span) / len(span),
        sum(c in " -_./()" for c in span), bool(HINTS[kind].search(before)), bool(HINTS[kind].search(after)),
        before.rstrip()[-1:] in ("=", ":"), before[-1:] in ('"', "'", "`"), any(c in string.digits for c in before[-4:]),
        "/" in before[-2:] + after[:1],
    ]


class BoostedTrees:
    """Logistic gradient boosting of trees with two levels of splits."""

    def __init__(self, rounds: int = 40, rate: float = 0.3):
        self.rounds, self.rate, self.trees = rounds, rate, []

    @staticmethod
    def split(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
        """The feature and threshold that fit the gradients ``g`` with weights ``h`` best."""
        best, found = -1.0, (0, np.inf)
        for k in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, k], np.linspace(0, 1, 17)[:-1], method="lower")):
                left = x[:, k] <= cut
                gain = sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in (left, ~left))
                if gain > best:
                    best, found = gain, (k, float(cut))
        return found

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        score = np.zeros(len(x))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            g, h = y - p, p * (1 - p)
            root = self.split(x, g, h)
            side = x[:, root[0]] > root[1]
            halves = []
            for s in (~side, side):
                k, cut = self.split(x[s], g[s], h[s]) if s.any() else (0, np.inf)
                right = x[:, k] > cut
                halves.append((k, cut, *(float(self.rate * g[m].sum() / (h[m].sum() + 1)) for m in (s & ~right, s & right))))
            self.trees.append((root, halves))
            score = self.score(x)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        out = np.zeros(len(x))
        for (k, cut), halves in self.trees:
            each = [np.where(x[:, j] > c, high, low) for j, c, low, high in halves]
            out += np.where(x[:, k] > cut, each[1], each[0])
        return out


def candidates(kind: str, text: str) -> list[tuple[int, int]]:
    """Every span that could be of ``kind``. A key may also be one part of a path, so both are proposed."""
    spans = {m.span() for m in CANDIDATES[kind].finditer(text)}
    if kind == "access_key":
        spans |= {m.span() for m in JOINED_KEY.finditer(text) if m.end() - m.start() >= 20}
    return sorted(spans)


def examples(kind: str, rng: random.Random) -> tuple[str, int, int, int]:
    """A made-up training text with one span of ``kind`` or of something that looks like it: text, span, label."""
    number = lambda n: "".join(rng.choices(string.digits, k=n))
    word = lambda a, b: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(a, b)))
    real = rng.random() < 0.5
    if kind == "access_key":
        draw = lambda signs, a, b: "".join(rng.choices(signs, k=rng.randint(a, b)))
        signs = string.ascii_letters + string.digits
        span = rng.choice([
            lambda: draw("0123456789abcdef", 24, 64), lambda: draw(signs, 24, 64), lambda: draw(signs + "-_", 64, 700),
            lambda: draw(signs + "+/", 24, 100) + "=" * rng.randint(0, 2),
            lambda: ".".join(draw(signs + "-_", 20, 350) for _ in range(3))])()
        lead = rng.choice(['token = "', "api_key: ", "secret=", "password: ", "bearer "])
        if not real:
            span = rng.choice([word(20, 40), "-".join(word(3, 9) for _ in range(5)), "_" * 30, number(24), "-" * 40, span])
            lead = rng.choice(["see ", "commit ", "sha256 ", "/static/", "the ", ""])
            if rng.random() < 0.4:  # paths and addresses are no keys, whatever stands before them
                span = rng.choice(["/", "//www.", ""]) + rng.choice("/.").join(word(3, 9) for _ in range(5)) + rng.choice(
                    ["", ".html", f"/{number(4)}/{number(2)}/{word(3, 9)}-{word(3, 9)}"])
                lead = rng.choice([lead, "https:", "token: ", "key = ", "password: "])
    elif kind == "masked_email":
        span = f"{word(3, 9)} (at) {word(3, 9)} (dot) com" if real else f"{word(3, 9)} (at) {word(1, 2)}.{number(1)}"
        lead = rng.choice(["mail ", "contact: ", "write to ", ""]) if real else rng.choice(["measured ", "sold "])
    elif kind == "national_id":
        span = f"{number(3)}-{number(2)}-{number(4)}"
        lead = rng.choice(["SSN ", "social security number: ", "identity no. "] if real else ["part ", "order ", "", "code "])
    else:
        span = rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(3)} {number(3)} {number(4)}", f"{number(3)}-{number(3)}-{number(4)}"])
        lead = rng.choice(["phone ", "call ", "tel: ", "fax "] if real else ["item ", "lot ", "", "between ", "sum "])
    text = f"{word(2, 8)} {word(2, 8)} {lead}"
    closing = '"' * text.endswith('"')
    return text + span + closing + f" {word(2, 8)}.", len(text), len(text) + len(span), int(real)


@lru_cache(maxsize=None)
def span_model(kind: str, rows: int = 1200, precision: float = 0.98) -> tuple[BoostedTrees, float]:
    """Trees for ``kind`` and the lowest score at which ``precision`` of unseen examples are right."""
    rng = random.Random(kind)
    made = [examples(kind, rng) for _ in range(rows)]
    x = np.array([features(kind, *m[:3]) for m in made], float)
    y = np.array([m[3] for m in made])
    half = rows // 2
    trees = BoostedTrees().fit(x[:half], y[:half])
    score = trees.score(x[half:])
    order = np.argsort(-score)
    right = np.cumsum(y[half:][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return trees, float(max(score[order[good[-1]]], 0)) if len(good) else math.inf


def added_spans(text: str, models: dict[str, tuple[BoostedTrees, float]]) -> list[tuple[str, int, int]]:
    """Proposed spans whose score reaches the threshold of their kind."""
    out = []
    for kind in CANDIDATES:
        spans = candidates(kind, text)
        if spans:
            trees, least = models[kind]
            scores = trees.score(np.array([features(kind, text, *s) for s in spans], float))
            good = [s for s, score in zip(spans, scores) if score >= least]
            out += [(kind, *s) for s in good if not any(a <= s[0] and s[1] <= b and (a, b) != s for a, b in good)]
    return out


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced together."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(docs: DataFrame, redacted: bool = True, key: str = "doc_id") -> DataFrame:
    """Personal data in every whole text.

    Gives ``key``, the number of spans of each fixed kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``),
    ``base_sha256`` (of the fixed kinds' spans), ``spans`` (all spans as ``kind:start:end`` in code points, end
    exclusive, by kind and start, comma-joined) and, if ``redacted``, the ``text`` with its spans replaced. Null and empty
    texts have no spans, repeated rows are searched each, an empty table gives an empty result and other columns are
    ignored.
    """
    models = {kind: span_model(kind) for kind in ADDED_KINDS}
    joined = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def make():
        def found(texts):
            for text in texts:
                base = base_spans(text)
                fixed = [(kind, *span) for kind in BASE_KINDS for span in base[kind]]
                spans = fixed + added_spans(text, models)
                row = (*(len(base[kind]) for kind in BASE_KINDS),
                       hashlib.sha256(joined(fixed).encode()).hexdigest(), joined(spans))
                yield (*row, redact(text, spans)) if redacted else row
        return found

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return map_texts(docs, make, f"{counts}, base_sha256 string, spans string" + ", text string" * redacted, key)
