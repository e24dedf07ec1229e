"""Splitting text into the pieces that byte-pair encoders merge within.

Unicode classes need the ``regex`` module. Texts whose characters all lie below U+0250 (Latin letters, digits,
punctuation) are split by an equal pattern with spelled-out classes, which the standard ``re`` runs in half the time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

SPACE = r"\t-\r \x85\xa0  -     　"
LATIN_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
LATIN_NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
BEYOND_LATIN = re.compile("[^\0-ɏ]")


def splitter(template: str) -> Callable[[str], list[str]]:
    """A function that lists all matches of ``template``, in which ``{L}``, ``{N}`` and ``{S}`` stand for the
    contents of the character classes of letters, numbers and white space."""
    fill = lambda letters, numbers: template.replace("{L}", letters).replace("{N}", numbers).replace("{S}", SPACE)
    latin = re.compile(fill(LATIN_LETTERS, LATIN_NUMBERS)).findall
    full = regex.compile(fill(r"\p{L}", r"\p{N}")).findall
    beyond = BEYOND_LATIN.search
    return lambda text: full(text) if beyond(text) else latin(text)


#: Contractions, then runs of letters, numbers or other signs with a leading space, then white space.
BYTE_BPE_PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"


class Memo(dict):
    """Answers by piece; asks ``answer`` for new pieces and starts afresh when it holds ``limit`` of them."""

    def __init__(self, answer: Callable, limit: int = 400_000):
        super().__init__()
        self.answer, self.limit = answer, limit

    def __missing__(self, piece):
        if len(self) >= self.limit:
            self.clear()
        self[piece] = out = self.answer(piece)
        return out
