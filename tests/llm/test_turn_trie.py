"""The conversation trie against one that walks every opening of every conversation."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from abode.llm import turn_trie
from abode.llm.turn_trie import Node, insert, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain(rows, convs):
    talks = {c: [] for c in convs if c is not None}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            tie = sha256(f"{len(role.encode())}:{role}{text}".encode()).hexdigest()
            talks.setdefault(conv, []).append((turn is not None, turn or 0, tie, role, text))
    members, ends = {}, {}
    for conv, talk in talks.items():
        path = tuple(t[3:] for t in sorted(talk))
        ends.setdefault(path, []).append(conv)
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def below(p):
        return [p] + [q for c in children[p] for q in below(c)]

    words = lambda p: len(p[-1][1].encode().split()) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]),
                   sum(not children[q] for q in below(p)), sum((len(members[q]) - 1) * words(q) for q in below(p)),
                   sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
                  for p, m in members.items())


def found(spark, rows, convs=None):
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long") if convs is not None else None
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


def talks(n, seed=3):
    """Made-up turns: few different ones, so that openings and whole conversations repeat; a third are equal."""
    draw = random.Random(seed)
    for conv in range(n):
        size = 4 if conv % 3 == 0 else draw.randrange(1, 7)
        for turn in range(size):
            yield conv * 7, turn, "user", "same words here" if conv % 3 == 0 else draw.choice("abcd") * turn + " x y z", "clash"


# Turns in one text are equal neither to two turns nor to a role that continues in the text.
ODD = [(1, None, None, None, ""), (1, 2, "user", "é " * 50_000, ""), (2, None, "", "", ""), (3, 1, "us", "er", ""),
       (3, 1, "user", "", ""), (4, 1, "user", "", ""), (4, 1, "user", "", ""), (None, 1, "user", "lost", "")]


@pytest.mark.parametrize("size", [7, 20_000])
def test_equals_a_plain_trie(spark, monkeypatch, size):
    monkeypatch.setattr(turn_trie, "RANGE", size)  # small ranges: most openings lie on borders
    rows = list(talks(150)) + ODD
    convs = [r[0] for r in rows] + [5000, 5001, None]
    assert found(spark, rows, convs) == plain(rows, convs)


def test_without_conversations(spark):
    assert found(spark, ODD) == plain(ODD, [])
    assert found(spark, []) == []
    assert found(spark, [], [9]) == plain([], [9])


def test_layouts_hold_every_byte():
    root = Node(b"")
    keys = [bytes([a, b]) + b"tail" for a in range(0, 256, 5) for b in range(a, 256)] + [b"", b"\0\0ta"]
    random.Random(1).shuffle(keys)
    for key in keys:
        insert(root, key, key)
    held, todo = [], [(root, b"")]
    for node, path in todo:
        held += [path + node.path] if node.value is not None else []
        todo += [(c, path + node.path + bytes([b])) for b in range(256) if (c := node.child(b))]
        assert node.value is None or node.value == path + node.path
    assert sorted(held) == sorted(keys)
