"""The Merkle manifest against a plain tree built in one process."""

from __future__ import annotations

from hashlib import sha256

import pytest

from abode.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, node string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root and, per node, its siblings from bottom to top."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(place):
            at = p - p % 8
            paths[k].append((nodes[at:p], nodes[p + 1:at + 8]))
            place[k] = p // 8
        nodes = [h(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows):
    """(key, leaf, subroot, root, proof digest, folded root) of every row."""
    groups = {}
    for row in rows:
        doc_id, text, lang, source, n_chars, received = row[:6]
        old, new = (leaf((doc_id, source, lang, n_chars, t)) for t in (text, received))
        groups.setdefault((lang is not None, (lang or "").encode()), []).append(
            ((doc_id is not None, doc_id or 0), old, new, doc_id))
    order = sorted(groups)
    trees = [climb([r[1] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in order]
    root, above = climb([t[0] for t in trees])
    out = []
    for g, (subroot, paths), top in zip(order, trees, above):
        for (_, old, new, doc_id), path in zip(sorted(groups[g], key=lambda r: r[:3]), paths):
            path = path + top
            node = new
            for left, right in path:
                node = h(*left, node, *right)
            out.append((doc_id, old, subroot, root, h(*(x for left, right in path for x in left + right)), node, node == root))
    return out


def proved(spark, rows, height=4):
    df = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), {"text": "received"}, keep_proofs=False, height=height)
    return [tuple(r) for r in df.collect()]


# Made-up rows: one language holds most of them; nulls, repeated rows and ids, empty and long texts, few and many groups.
BIG = [(k, f"Text {k}", "de" if k % 3 else ("fr", None, "é", "z")[k // 3 % 4], "web", k, f"text {k}" if k % 5 == 0 else f"Text {k}",
        "clash") for k in range(0, 1400, 2)]
ODD = [(None, "a", "de", None, None, "a", None), (None, "a", "de", None, None, "a", None), (7, None, "de", "x", 0, None, None),
       (7, "", "de", "x", 0, "b", None), (7, "", "de", "x", 0, "b", None), (2**60 + 1, "é" * 100_000, "xx", "x", 1, "é" * 100_000, None)]


@pytest.mark.parametrize("height", [1, 4])
@pytest.mark.parametrize("rows", [BIG + ODD, ODD[:1], BIG[1:3], [(k, "a", f"l{k}", "", 1, "A", "") for k in range(70)]],
                         ids=["mixed", "one row", "one group", "many groups"])
def test_equals_a_plain_tree(spark, rows, height):
    order = lambda r: tuple(map(str, r))
    assert sorted(proved(spark, rows, height), key=order) == sorted(plain(rows), key=order)


def test_an_empty_table_has_an_empty_manifest(spark):
    assert proved(spark, []) == []


def test_kept_proofs_lead_to_the_root(spark):
    rows = manifest.prove_rows(spark.createDataFrame(BIG, SCHEMA)).collect()
    assert all(r["verified"] and manifest.fold(r["leaf"], r["proof"]) == r["root"] for r in rows)
