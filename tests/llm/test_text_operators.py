"""The operators that judge single texts or compare them word by word, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from paygrid.llm.decontamination import BenchmarkIndex, contaminated, contamination, decontaminate, n_hit
from paygrid.llm.quality_rules import apply_quality_rules, quality
from paygrid.llm.simhash_dedup import drop_near_duplicates, near_duplicates
from paygrid.llm.substring_dedup import remove_repeats
from tests.llm.tables import COLUMNS, documents, odd_texts, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.mark.parametrize("slice_bytes", [1 << 20, 200])
def test_benchmark_windows_are_found_word_by_word(spark, slice_bytes):
    texts = odd_texts()
    items = [("7", texts[4]), ("12", " ".join(texts[8].split()[:5])), ("9", None), ("3", "W1, never.seen"), (None, texts[25])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination(documents(spark, texts), benchmark, slice_bytes=slice_bytes).select("document.doc_id", "found.*", n_hit().alias("n_hit")))
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    for i, text in enumerate(texts):
        own, hit, names = cut(text), set(), set()
        for item, quoted in items:
            q = cut(quoted)
            for k in range(max(1, len(q) - 12) if q else 0):
                window = q[k : k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(item or "")
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(own), len(hit), sorted(names))


def test_benchmark_windows_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("paygrid.llm.decontamination.window_hashes", lambda ids, n: ids[: max(0, len(ids) - n + 1)] % np.uint64(2))
    index = BenchmarkIndex([("a", b"x y z"), ("b", b""), ("c", b"p q r x y"), ("d", b"Y, z q"), ("e", b"z")], window=2)
    hit, found = index.find(b"y z n x y q p q".split())
    assert hit.tolist() == [True, True, False, True, True, False, True, True]
    assert found == {"a", "c", "d", "e"}


def test_decontamination_keeps_clean_documents_and_their_columns(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    kept = decontaminate(docs, spark.createDataFrame([("1", texts[4])], "item_id string, text string"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {4}
    assert decontaminate(docs.limit(0), spark.createDataFrame([], "item_id string, text string")).count() == 0
    assert contamination(docs, spark.createDataFrame([], "item_id string, text string")).filter(contaminated()).count() == 0


def test_quality_statistics(spark):
    texts = [*odd_texts(), "a b c d e f a b c d e\n\na b\na b\n x|y #1 \n"]
    found = by_id(quality(documents(spark, texts)))
    for i, text in enumerate(texts):
        own, seen, repeats, hit = WORD.findall(text or ""), set(), 0, set()
        count = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        for k in range(len(own) - 4):
            if count[tuple(own[k : k + 5])] > 1:
                hit.update(range(k, k + 5))
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeats += line in seen
                seen.add(line)
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), repeats, len(hit))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert r["base_failed"] == (len(own) < 10 or 100 * len(hit) > 20 * len(own))


def test_lines_that_a_host_repeats_are_removed_but_copies_are_not(spark):
    chance = random.Random(4)
    notice = words(chance, 12)
    carriers = [f"{words(chance, 20)}\n{notice}\n{words(chance, 20)}" for _ in range(12)]
    copy = f"{words(chance, 20)}\n{words(chance, 20)}"
    texts = [*carriers, *[copy] * 12, f"{notice}\nshort rest"]
    rows = by_id(quality(documents(spark, texts), max_documents=10))
    assert all(rows[i]["kept"] and len(rows[i]["boilerplate"]) == 1 for i in range(12))
    assert all(rows[i]["kept"] and not rows[i]["boilerplate"] for i in range(12, 24))
    assert not rows[24]["kept"] and not rows[24]["base_failed"]
    many = documents(spark, carriers * 10 + [f"{words(chance, 30)}\n{notice}" for _ in range(101)])
    cleaned = apply_quality_rules(many)
    assert cleaned.columns == many.columns and not any(notice in r["text"] or r["n_chars"] != len(r["text"]) for r in cleaned.collect())


def test_pages_that_share_many_lines_lose_them_all(spark):
    chance = random.Random(6)
    shared = [words(chance, 6) for _ in range(20)]
    own = [[words(chance, 40) for _ in range(3)] for _ in range(30)]
    rows = by_id(quality(documents(spark, ["\n".join([*shared, *lines]) for lines in own] + ["\n".join([*shared, "little else"])]), max_documents=10))
    assert all(len(rows[i]["boilerplate"]) == 20 for i in range(31))
    assert all(rows[i]["kept"] for i in range(30)) and not rows[30]["kept"]


def test_fingerprints_and_their_components(spark):
    texts = odd_texts()
    texts += [texts[20] + " extra", None]
    prints = []
    for text in texts:
        own = WORD.findall((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[k : k + 3]).encode(), 42) for k in range(max(1, len(own) - 2))] if own else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    docs = documents(spark, texts)
    found = by_id(near_duplicates(docs))
    assert [found[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == smallest
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(smallest)


def test_unique_texts_stay_whatever_their_ids(spark):
    chance = random.Random(7)
    a, b, c, d, e = (words(chance, 60, 10**6) for _ in range(5))
    rows = [(1, a), (2, b), (2, a), (2, c), (None, d), (None, e), (None, d), (None, a), (3, e), (2, c)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], COLUMNS)
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in drop_near_duplicates(docs).collect())) == sorted([(1, a), (2, b), (2, c), (0, d), (3, e)])


def test_repeats_are_found_between_rows_that_share_an_id_or_have_none(spark):
    chance = random.Random(8)
    passage, *own = (words(chance, 20, 10**6) for _ in range(8))
    texts = [(None, f"{own[0]} {passage}"), (None, f"{passage} {own[1]} {own[2]}"), (5, f"{own[3]} {own[4]}"), (5, f"{own[5]} {own[3]}"), (5, f"{own[3]} {own[4]}")]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in texts], COLUMNS)
    left = [(r["doc_id"], r["left"]["text"]) for r in remove_repeats(docs).collect()]
    unnamed, named = [" ".join(t for i, t in left if i == k) for k in (None, 5)]
    assert [unnamed.count(x) for x in (passage, *own[:3])] == [1, 1, 1, 1]
    assert [named.count(x) for x in own[4:6]] == [2, 1] and named.count(own[3]) in (1, 2)


def test_words_in_windows_of_earlier_documents_are_removed(spark):
    texts = odd_texts(2)
    docs = documents(spark, texts).union(spark.createDataFrame([(None, texts[4], None, None, None, None, None)], COLUMNS))
    first, expected = {}, {}
    for i, text in [*enumerate(texts), (None, texts[4])]:
        own, gone = WORD.findall(text or ""), set()
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k : k + 13]), i) != i:
                gone.update(range(k, k + 13))
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = {r["doc_id"]: tuple(r["left"]) for r in remove_repeats(docs).collect()}
    assert {k: hashlib.sha256(repr(v).encode()).digest() for k, v in found.items()} == {k: hashlib.sha256(repr(v).encode()).digest() for k, v in expected.items()}
    assert found[None][1] > 0 or len(texts[4].split()) < 13
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents_without_ids_are_judged_one_by_one(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(None, t, "en", "site", 0, 0, "") for t in (good, "too short", " ".join(["buy now"] * 40), good, None)]
    assert [r["text"] for r in apply_quality_rules(spark.createDataFrame(rows, COLUMNS)).collect()] == [good, good]
