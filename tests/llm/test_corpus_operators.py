"""Corpus operators against plain definitions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from abode.llm import (byte_bpe, exact_copies, language, packing, personal_data, quality, repeated_passages, sharding,
                       similar_sets, suffixes, token_counts)
from abode.plans.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens int, size string"


def made_up_texts() -> list[str | None]:
    """Invented prose with exact copies, near copies, a shared passage, personal data and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(300), prose(90)
    near = []
    for _ in range(12):
        edited = base.split()
        for at in rng.sample(range(300), rng.randint(1, 12)):
            edited[at] = rng.choice(words).upper()
        near.append(" ".join(edited))
    return [None, "", " \t\n", "one", "one", "two words", "a b c d e", base, base.replace(" ", "  "), base, *near,
            prose(60) + " " + passage, passage + "\n" + prose(80), prose(70) + passage, "x" * 3000, prose(4000),
            "É漢字 x́ don't 'RE 12½ <|endoftext|> İΣ \U0001f600", "mail a.b@c.de, 10.0.0.1 or +49 (30) 1234-5678.",
            "4111 1111 1111 1111 and 4111111111111112", "a@b.c@d.e @x 999.1.1.1.5 1.2.3.4.5", *(prose(k) for k in (48, 52, 90, 200))]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ("en", "fr", None)[k % 3], None, None, 7, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def test_token_counts_equal_the_library(docs, empty, texts, monkeypatch):
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    got = by_id(token_counts.count_tokens(docs, path))
    assert [got[k]["n_tokens"] for k in range(len(texts))] == want
    assert got[0]["n_bytes"] == 0 and not got[0]["over_limit"]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_chunks_compose_to_the_whole_count(texts, monkeypatch):
    import json
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        count = token_counts.TokenCounter(json.load(file))
    whole = [count(t or "") for t in texts]
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    assert [count(t or "") for t in texts] == whole


def test_long_texts_are_cut_where_the_tokenizer_cuts(spark):
    # Made-up texts of over 65,536 characters; U+001C to U+001F are white space to Python, but signs to the tokenizer.
    from tokenizers import Tokenizer
    rng = random.Random(8)
    signs = ["a", "to", "!", "?!", "\x1c", "\x1f", " ", "\n", "\x85", "\u3000", "é", "e\u0301", "7"]
    texts = ["".join(rng.choices(signs, k=60_000)) for _ in range(12)] + ["\x1c!" * 70_000, "ab\x1c" * 50_000 + " \x1c"]
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path))
    assert [got[k]["n_tokens"] for k in range(len(texts))] == [
        len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_byte_bpe_equals_the_library_and_round_trips(docs, empty, texts):
    import tiktoken
    path = tokenizer("byte_bpe_50k.tiktoken")
    ranks = {token: k for k, token in enumerate(byte_bpe.read_ranks(path))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.encode_documents(docs, path))
    for k, text in enumerate(texts):
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert bytes(got[k]["ids"]) == ids
        assert got[k]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_perfect_hash_has_a_slot_for_every_key():
    keys = [str(k).encode() for k in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(3000)) and table.get(b"other") is None


def test_language_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    syllables = {"aa": ["tion", "the", "ing", "er"], "bb": ["eau", "ment", "oi", "ré"], "cc": ["ung", "sch", "keit", "ä"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    rows = [(k, make(lang), lang, None, None, 0, "") for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    train = spark.createDataFrame(rows, SCHEMA)
    model = language.fit_languages(train, train.doc_id < 120)
    odd = [(200, None, None, None, None, 0, ""), (201, "12 %", "aa", None, None, 0, "")]
    got = by_id(language.identify(spark.createDataFrame(rows[120:] + odd, SCHEMA), model))
    assert sum(got[r[0]]["lang_pred"] == r[2] for r in rows[120:]) >= 58
    assert got[200]["lang_pred"] == got[201]["lang_pred"] == "und"
    nothing = language.fit_languages(empty, empty.doc_id > 0)
    assert {r["lang_pred"] for r in language.identify(train, nothing).collect()} == {"und"}


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} if words else set()


def test_similar_documents_equal_all_pairs(docs, empty, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = by_id(similar_sets.similar_documents(docs))
    assert [(got[k]["n_shingles"], got[k]["component_id"]) for k in range(len(texts))] == list(zip(map(len, sets), group))
    assert similar_sets.similar_documents(empty).count() == 0


def test_links_between_sets_of_unlike_size_are_found(spark):
    """Made-up texts that lack up to a fifth of another one, at its start, at its end or throughout, near the threshold."""
    rng, rows = random.Random(21), []
    for size in (1, 2, 3, 4, 7, 12, 40, 150, 151, 400):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size + 4)]
        for cut in (0, size // 4 - 1, size // 4, size // 4 + 1, size // 5):
            rows += [base[max(cut, 0):], base[:len(base) - max(cut, 0)], base + [f"x{k}" for k in range(max(cut, 0))]]
    texts = [" ".join(words) for words in rows]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = list(range(len(texts)))
    for a, b in links:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = by_id(similar_sets.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[k]["component_id"] for k in range(len(texts))] == group


def test_copies_with_many_edits_of_their_own_are_linked(spark):
    """Made-up copies of one text, each with ten words changed: their shared shingles are the frequent ones."""
    rng = random.Random(11)
    base = [f"w{k}" for k in range(1000)]
    copies = [base]
    for c in range(24):
        edited = list(base)
        for at in range(rng.randrange(90), 1000, 100):
            edited[at] = f"edit{c}x{at}"
        copies.append(edited)
    rows = [(k, " ".join(words), None, None, None, 0, "") for k, words in enumerate(copies)]
    sets = [shingles(r[1]) for r in rows]
    assert all(100 * len(a & b) >= 75 * len(a | b) for a, b in itertools.combinations(sets, 2))
    got = by_id(similar_sets.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(2)))
    assert {r["component_id"] for r in got.values()} == {0}


def test_sets_stay_in_place_when_copies_are_left_out(spark):
    """Made-up sets of which two are copies: too many to send all ids around, but the copies' ids are few."""
    rows = [(k, 5, k % 2998, 0) for k in range(3000)]
    prints = spark.createDataFrame(rows, "doc_id long, n_shingles long, f1 long, f2 long")
    space = Workspace(spark, name="copies")
    sets = space.write(prints.selectExpr("doc_id", "n_shingles as size"), "sets")
    classes = space.write(prints.groupBy("f1").agg(F.min("doc_id").alias("first_id")), "classes")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept = similar_sets.one_of_each(sets, space.write(prints, "prints"), classes, space)
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(2998))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_packing_places_every_token_once(docs, empty, texts):
    from tokenizers import Tokenizer
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
    for k, text in enumerate(texts):
        mine = sorted(pieces[k], key=lambda r: r["piece"])
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(bytes(r["ids"]) for r in mine) == ids
        assert all(r["length"] == 256 for r in mine[1:])
    for placed in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(placed)))
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for size, letters in ((1, 1), (40, 1), (300, 2), (2000, 200)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        text = data.tobytes()
        assert suffixes.suffix_array(data, size + 1).tolist() == sorted(range(size), key=lambda k: text[k:])


def check_removed(got: dict, texts: list[str | None]):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[k:k + 400] for b in data for k in range(len(b) - 399))
    for k, b in enumerate(data):
        covered = set()
        for at in range(len(b) - 399):
            if seen[b[at:at + 400]] > 1:
                covered.update(range(at, at + 400))
        runs = sum(at - 1 not in covered for at in covered)
        assert (got[k]["n_removed"], got[k]["n_spans"]) == (len(covered), runs)
        assert bytes(got[k]["kept"]) == bytes(x for at, x in enumerate(b) if at not in covered)


def test_repeated_passages_equal_counting_every_string(docs, empty, texts):
    check_removed(by_id(repeated_passages.remove_repeats(docs)), texts)
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_no_shard_holds_all_surroundings_of_a_common_passage(spark, monkeypatch):
    """Made-up texts that share a passage, each with other words around it."""
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("aeinrst", k=6)) for _ in range(n))
    passage = prose(70)
    texts = [f"{prose(60)} {passage} {prose(60)}" for _ in range(30)]
    compare, largest = repeated_passages.compare_contexts, []

    def watched(contexts, *rest):
        sizes = contexts.selectExpr("anchor", "length(bytes) as n").groupBy("anchor").sum("n").collect()
        largest.append(max((r[1] for r in sizes), default=0))
        return compare(contexts, *rest)

    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeated_passages, "compare_contexts", watched)
    rows = [(k, t, None, None, None, 0, "") for k, t in enumerate(texts)]
    check_removed(by_id(repeated_passages.remove_repeats(spark.createDataFrame(rows, SCHEMA))), texts)
    assert max(largest) <= 5000


def test_base_spans_equal_a_plain_search(texts):
    for text in [t or "" for t in texts] + ["a@b.c@d.e", "x@y", "..a@b-.c.d..", "1" * 5000 + ".1.1.1", "+1 (2) 3456-78 9"]:
        got = personal_data.base_spans(text)
        assert got["email"] == [m.span() for m in personal_data.EMAIL.finditer(text)]
        plain = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        assert got["ip"] == [m.span() for m in plain if all(int(p[:4000]) < 256 for p in m[0].split("."))]


def test_personal_data_is_found_and_redacted(docs, empty, texts):
    got = by_id(personal_data.find_personal_data(docs))
    at = next(k for k, t in enumerate(texts) if t and t.startswith("mail "))
    assert got[at]["text"] == "mail [EMAIL], [IP] or [PHONE]."
    assert got[at]["spans"] == "email:5:13,ip:15:23,phone:27:45"
    assert got[at + 1]["n_card"] == 1 and got[0]["spans"] == "" and got[7]["text"] == texts[7]
    assert personal_data.find_personal_data(empty).count() == 0


def test_long_and_joined_keys_are_found_whole():
    """All keys are made up for the test."""
    rng = random.Random(8)
    draw = lambda signs, n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + signs, k=n))
    models = {kind: personal_data.span_model(kind) for kind in personal_data.ADDED_KINDS}
    keys = [draw("-_", 342), draw("", 12) + "/" + draw("", 15) + "+" + draw("", 11), draw("+/", 43) + "=",
            f"{draw('', 36)}.{draw('-_', 400)}.{draw('-_', 342)}", draw("", 40)]
    for key in keys:
        text = f'set the secret token = "{key}" here'
        assert personal_data.added_spans(text, models) == [("access_key", 24, 24 + len(key))]
    for other in ("/usr/local/share/fonts/truetype/readme", "https://www.example.com/some/long/path/to/page.html"):
        assert personal_data.added_spans(f"the key: {other} here", models) == []


def test_shards_are_balanced_and_keep_copies_together(spark, docs, empty, texts):
    many = spark.range(4000).selectExpr("id as doc_id", "repeat(cast(id % 3000 as string), 1 + cast(id % 17 as int)) as text")
    rows = sharding.shard_documents(many).collect()
    size, slots, at = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        at[r["text_crc32"]].add(r["shard"])
    assert len(rows) == 4000 and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in at.values())
    assert sharding.shard_documents(docs).count() == len(texts) and sharding.shard_documents(empty).count() == 0


def test_a_group_that_fits_into_a_shard_is_not_split(spark):
    many = spark.range(8000).selectExpr("id as doc_id", "if(id < 500, 'the same', cast(10000000 + id as string)) as text")
    rows = sharding.shard_documents(many).collect()
    size = collections.Counter()
    for r in rows:
        size[r["shard"]] += r["size"]
    assert len({r["shard"] for r in rows if r["doc_id"] < 500}) == 1
    assert len(rows) == 8000 and max(size.values()) < 1.02 * min(size.values())


def test_exact_copies(docs, empty, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = by_id(exact_copies.mark_copies(docs))
    for k, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (got[k]["keep_id"], got[k]["group_size"], got[k]["kept"]) == (same[0], len(same), same[0] == k)
        assert got[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.mark_copies(empty).count() == 0


def test_text_statistics_equal_counting(docs, empty, texts):
    got = by_id(quality.text_statistics(docs))
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        covered = {j + d for j, w in enumerate(windows) if w in often for d in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"], got[k]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert got[k]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert quality.judge(empty, []).count() == 0


def test_rules_separate_labelled_rows(spark):
    rng = random.Random(9)
    clean = lambda: " ".join("".join(rng.choices("abcde", k=5)) for _ in range(80))
    rows = [(k, clean() if k % 3 else clean().replace(" ", "%%% "), None, None, None, 0, "") for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.range(200).selectExpr("id as doc_id", "cast(id % 3 > 0 as int) as quality")
    rules = quality.fit_rules(docs, labels)
    got = by_id(quality.judge(docs, rules).filter("doc_id >= 200"))
    assert rules and all(r["kept"] == bool(k % 3) for k, r in got.items())
    assert quality.fit_rules(docs, labels.filter("quality = 1")) == []
