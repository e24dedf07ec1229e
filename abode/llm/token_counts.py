"""Counting tokens with a compiled finite-state transducer.

A word-level BPE tokenizer (lower-cased words, a mark on each word's last symbol) is compiled, as texts need it, into
a deterministic transducer over byte symbols. Each transition carries the number of tokens it adds. The number may be
negative, since a symbol can join tokens counted before. It rests on two facts about BPE: the encoding of a prefix of a
word is a prefix of an encoding, and a token may follow another exactly if the pair encodes to itself. So every
prefix has one last token, and a transition finds it among the tokens that end there.

White space returns the transducer to its start state. A chunk of text is therefore a map of states that needs three
things: what it adds to the word before it, the tokens it holds, and the word it leaves open. Such maps compose
associatively, and long texts are counted by composing their chunks pairwise.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abode.llm.pretokens import SPACE, Memo, splitter
from abode.llm.texts import map_texts

WORD_PIECES = r"'(?:s|t|re|ve|m|ll|d)|[{L}]+|[{N}]|[^{S}{L}{N}]+"
END = "</w>"
CHUNK_CHARS = 65_536
#: The characters between words; str.isspace knows a few more.
SPACES = [c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c)]


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class CountingTransducer:
    """Tokens of a word, read off the transitions that its bytes take.

    States are prefixes of words; each knows its last token and token count. States and transitions are made when a
    text first needs them. Beyond ``limit`` states, all are dropped between two words and made again on use.
    """

    def __init__(self, merges: list, limit: int = 400_000):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.ranks = {pair: k for k, pair in reversed(list(enumerate(pairs)))}
        #: Of each merged token, the rank of its merge and its two parts.
        self.made = {a + b: (k, a, b) for (a, b), k in reversed(self.ranks.items())}
        self.symbols = byte_symbols()
        self.limit = limit
        self.follows = Memo(self.stay_apart)
        self.clear()

    def clear(self) -> None:
        self.arcs: dict[int, tuple[int, int]] = {}
        self.parent, self.symbol, self.last, self.count = [0], [""], [""], [0]

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two neighbouring tokens encode to themselves.

        The merges beside the border are undone, latest first. The tokens would have joined if the parts at the border
        form a pair that merges before the merge undone last; of equal ranks the left one comes first.
        """
        a, b = pair
        bound = len(self.ranks)
        while self.ranks.get((a, b), bound) >= bound:
            left, right = self.made.get(a), self.made.get(b)
            if left and (not right or left[0] > right[0]):
                bound, a = left[0], left[2]
            elif right:
                bound, b = right[0] + 1, right[1]
            else:
                return True
        return False

    def arc(self, state: int, byte: int, ends: bool) -> tuple[int, int]:
        """Make the transition for ``byte``: the next state (0 after a word's end) and the tokens it adds."""
        token, before = self.symbols[byte] + END * ends, state
        while before and not self.follows[self.last[before], token]:
            while before:  # the next longer token that ends here
                token, before = self.symbol[before] + token, self.parent[before]
                if token in self.made:
                    break
        added = self.count[before] + 1 - self.count[state]
        if ends:
            return 0, added
        for column, value in ((self.parent, state), (self.symbol, self.symbols[byte]), (self.last, token),
                              (self.count, self.count[state] + added)):
            column.append(value)
        return len(self.parent) - 1, added

    def tokens_in(self, word: str) -> int:
        """How many tokens the transitions of ``word`` add up to."""
        if len(self.parent) > self.limit:
            self.clear()
        data, state, total = word.encode(), 0, 0
        for k, byte in enumerate(data, 1):
            ends = k == len(data)
            key = state << 9 | byte << 1 | ends
            found = self.arcs.get(key)
            if found is None:
                found = self.arcs[key] = self.arc(state, byte, ends)
            state, added = found
            total += added
        return total


class TokenCounter:
    """Token counts of whole texts as the tokenizer in a ``tokenizers`` JSON file gives them.

    The file must describe a word-level BPE: NFC, lower case, white space dropped, ``</w>`` on the last symbol.
    Special tokens inside a text count as one each, which is the library's default; none are added.
    """

    def __init__(self, spec: dict):
        self.per_word = Memo(CountingTransducer(spec["model"]["merges"]).tokens_in)
        self.pieces = splitter(WORD_PIECES)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def words(self, text: str) -> int:
        """Tokens of a text that starts and ends between words."""
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return sum(map(self.per_word.__getitem__, self.pieces(text)))

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """The map of a chunk: the text that joins the word before it, its own tokens, and the word it leaves open.
        Without white space it has no count and only joins."""
        first = min((at for c in SPACES if (at := text.find(c)) >= 0), default=None)
        if first is None:
            return text, None, ""
        last = max(map(text.rfind, SPACES)) + 1
        return text[:first], self.words(text[first:last]), text[last:]

    def then(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.words(a[2] + b[0]) + b[1], b[2]

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens; chunks are mapped one by one and composed pairwise."""
        if len(text) <= CHUNK_CHARS:
            return self.words(text)
        maps = [self.chunk(text[k:k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [reduce(self.then, maps[k:k + 2]) for k in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.words(head) + (count or 0) + self.words(tail)

    def __call__(self, text: str) -> int:
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every document.

    ``tokenizer_file`` is read where the job is planned and travels with the tasks. A null or empty text has no
    tokens; repeated rows are counted each; an empty table gives an empty result; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    spec = {"added_tokens": spec["added_tokens"], "model": {"merges": spec["model"]["merges"]}}

    def make():
        count = TokenCounter(spec)
        return lambda texts: [(len(text.encode()), count(text)) for text in texts]

    counted = map_texts(docs, make, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
