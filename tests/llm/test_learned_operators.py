"""Operators with a trained part: held-out accuracy, gradients and targets; and exact round trips of written forms."""

from __future__ import annotations

import itertools
import json
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paygrid.llm import token_store
from paygrid.llm.chat_format import canonical_turns, format_turns, formatted_text, loss_text, read_turns
from paygrid.llm.components import components
from paygrid.llm.language_id import identify_language, learn_languages
from paygrid.llm.line_dedup import _small, duplicate_lines, lines_of, near
from paygrid.llm.pii import BATCH, OVERLAP, WINDOW, _scores, _stretches, find, find_by_rule, learn, luhn, personal_data, train, training_windows
from paygrid.llm.pii_model import Tagger, encode
from paygrid.llm.source_mixing import FEATURES, TopicModel, fit_at_once, fit_by_joins, learn_topics, mix, rake, sample_mixture
from tests.llm.tables import COLUMNS, documents, odd_texts, words

SYLLABLES = {"en": "th er on an re he in ed nd ha", "fr": "eau oi qu tre ée ment aux ou le pa", "de": "sch ein ung ver ü cht en ie pf ß"}


def sentence(chance, lang, n):
    return " ".join("".join(chance.choices(SYLLABLES[lang].split(), k=chance.randrange(1, 4))) for _ in range(n))


def test_language_of_held_out_texts(spark):
    chance = random.Random(3)
    rows = [(i, sentence(chance, lang, chance.randrange(8, 60)), lang, "s", 0, 0, "") for i, lang in enumerate(list(SYLLABLES) * 60)]
    learned = learn_languages(spark.createDataFrame(rows[:90], COLUMNS))
    texts = [r[1].upper() if r[0] % 7 == 0 else r[1] for r in rows[90:]] + [None, "", "12 !?"]
    found = identify_language(documents(spark, texts), learned).orderBy("document.doc_id").select("language.*").collect()
    assert np.mean([f["nearest"] == r[2] for f, r in zip(found, rows[90:], strict=False)]) > 0.97
    assert [tuple(f) for f in found[-3:]] == [("und", 0.0, False)] * 3
    assert all(0 <= f["score"] <= 1 for f in found)
    assert identify_language(documents(spark, ["text"]), {}).first()["language"]["nearest"] == "und"


def test_rules_find_what_the_patterns_say():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    chance = random.Random(1)
    for _ in range(5000):
        text, expected = "".join(chance.choices("a_.@1 2+-(5%", k=chance.randrange(4, 40))), []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                right = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".") if kind == "ip"), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
                expected += [(kind, *m.span())] * right[kind]
        assert sorted(find_by_rule(text)) == sorted(expected)
    assert find_by_rule("a" * 300_000 + "@") == []
    assert find_by_rule("follow us\n@example.com") == []
    assert find_by_rule("to " + "a" * 70_000 + "@example.com") == [("email", 3, 70_015)]


def test_tagger_gradients():
    model = Tagger(5, precision="float64")
    windows, tags = encode("a1 b@c.d +12").reshape(2, -1), np.random.default_rng(1).integers(0, 5, (2, 6))
    _, grads = model.gradients(windows, tags)
    for name, value in model.p.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), value.shape)
        ends = []
        for step in (1e-5, -2e-5):
            value[at] += step
            ends.append(model.gradients(windows, tags)[0])
        value[at] += 1e-5
        assert grads[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-4)


def test_tagger_finds_what_rules_miss_in_new_texts(spark):
    # Addresses and numbers are made up for the test.
    chance = random.Random(5)
    number = lambda: f"+1 ({chance.randrange(200, 999)}) 555-{chance.randrange(1000, 9999)}"
    mail = lambda: f"{chance.randrange(99)}.{words(chance, 1)}@mail{chance.randrange(9)}.example.com"
    texts = [f"{words(chance, 12)} {chance.choice((number, mail))()} {words(chance, 12)}" for _ in range(300)]
    model = train([w for t in texts for w in training_windows(t)], steps=200)
    missed = [f"{words(chance, 9)} {number()[1:]} {words(chance, 9)}" for _ in range(40)]
    assert all(not find_by_rule(t) for t in missed)
    assert np.mean([any(s[0] == "phone" for s in find(t, model)[1]) for t in missed]) > 0.6
    clean = [words(chance, 30) for _ in range(40)]
    assert not any(find(t, model)[1] for t in clean)
    found = personal_data(documents(spark, [None, "", texts[0]]), model).orderBy("document.doc_id").select("found.*").collect()
    assert [len(r["base"]) for r in found] == [0, 0, 1] and set(found[2]["base"]) <= set(found[2]["spans"])
    assert learn(documents(spark, [None, "nothing here"])) is None


def test_tagger_reads_whole_words_around_signs():
    # Addresses are made up for the test.
    for address in ("christopher.montgomery (@) mathematics-department.example.org", "christopher.montgomery[ @ ]mathematics-department.example.org", "a @ b.example.com"):
        text = f"{'word ' * 20}{address}{' word' * 20}"
        (low, high), = _stretches(text)
        assert address in text[low:high] and high - low < len(address) + 60
    assert _stretches("no sign") == [] and _stretches("1") == [(0, 1)]
    assert _stretches("a" * 10**6 + " 1" * 1000 + "b" * 10**6) == [(0, 2_002_000)]


def test_raking_meets_every_margin_and_sampling_follows(spark):
    tokens = np.array([100.0, 10, 5, 400])
    margins, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.3, 0.7]), np.array([0.5, 0.5])]
    weights = rake(tokens, margins, targets)
    for at, target in zip(margins, targets, strict=True):
        assert np.bincount(at, weights) == pytest.approx(target)
    chance = random.Random(2)
    rows = [(i, words(chance, 30), chance.choice(("en", "fr")), "small" if i % 4 == 0 else "large", 0, 0, "") for i in range(100, 2100)]
    docs = spark.createDataFrame(rows, COLUMNS).union(documents(spark, odd_texts(), None, None))
    taken = mix(docs, {"source": {"large": 0.5, "small": 0.5}}, keep=0.2).groupBy("mixed.source").agg(F.sum(F.col("mixed.n_tokens") * F.col("mixed.sampled").cast("int")).alias("n"))
    sums = {r["source"]: r["n"] for r in taken.collect()}
    assert sums["small"] / (sums["small"] + sums["large"]) == pytest.approx(0.5, abs=0.1) and sums[""] == 0
    assert sample_mixture(docs).columns == docs.columns
    assert mix(docs.limit(0)).count() == 0


def test_every_source_has_its_own_target(spark):
    chance = random.Random(6)
    rows = [(None, words(chance, 12), "en", f"s{i % 1200}", 0, 0, "") for i in range(2400)]
    targets = {"source": {f"s{i}": 1.0 + (i == 1199) * 40 for i in range(1200)}}
    found = mix(spark.createDataFrame(rows, COLUMNS), targets, 0.3, TopicModel({}, np.eye(FEATURES)[:1])).select("mixed.*").collect()
    assert min(r["probability"] for r in found) > 0 and all(r["probability"] == 1 for r in found if r["source"] == "s1199")
    assert 0 < sum(r["sampled"] for r in found) < 2400  # rows without an id are drawn one by one


def test_cells_are_fitted_alike_in_memory_and_by_joins(spark):
    cells = spark.createDataFrame([(s, x, t, 10 + 7 * i) for i, (s, x, t) in enumerate((s, x, t) for s in "abc" for x in "de" for t in "01")],
                                  "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 3.0, "b": 1.0}}
    found = [{tuple(r[:3]): r["probability"] for r in fit(cells, targets, 0.3).collect()} for fit in (fit_at_once, fit_by_joins)]
    assert found[0] == pytest.approx(found[1], rel=1e-6) and sum(p > 0 for p in found[0].values()) == 8


def test_topics_know_every_language_however_rare(spark):
    chance = random.Random(9)
    rows = [(i, words(chance, 10), f"rare{i}" if i < 10 else "en", "s", 0, 0, "") for i in range(4000)]
    assert set(learn_topics(spark.createDataFrame(rows, COLUMNS), passes=2).means) == {"en", *(f"rare{i}" for i in range(10))}


def test_encoding_by_word_equals_encoding_whole_texts():
    encoder, chance = token_store.WordEncoder(Tokenizer.from_file(token_store.default_tokenizer())), random.Random(4)
    odd = [*map(chr, range(9, 14)), *map(chr, range(0x20, 0x250)), *"\u0300\u0308\u0327\u0344\u0345\u1100\u1161\u200b\u2028\u3000\u4e2d\u1e9e\U0001f600"]
    texts = [f"a{c}b {c}m, T{c}." for c in odd] + ["".join(chance.choices(odd, k=chance.randrange(1, 12))) for _ in range(20_000)] + ["T\u0308ab"]
    assert encoder.by_word
    assert [t for t in texts if encoder._by_word(t.encode()) != encoder._whole(t.encode())] == []


@pytest.mark.parametrize("bits", [True, False])
def test_token_store_round_trip(spark, tmp_path, bits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts, tokenizer, start = odd_texts(), Tokenizer.from_file(path), 0
    token_store.write_tokens(documents(spark, texts).repartition(5), str(tmp_path / "store"), path, bits=bits, block_ids=1000, chunk_ids=3000)
    found = {r["doc_id"]: r for r in token_store.read_tokens(spark, str(tmp_path / "store"), block_ids=1000).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert found[i]["start"] == start and np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_chats_of_every_layout_survive_formatting(spark):
    # Chat turns are made up for the test; some hold the template's own control strings.
    tricky = "</s>[INST] ok [/INST] <\\s> [\\/INST] <\\\\/s>\n"
    records = [({"messages": [{"role": "system", "content": tricky}, {"role": "user", "content": None}, {"role": "assistant", "content": tricky}]}, [("system", tricky), ("user", ""), ("assistant", tricky)]),
               ({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": ""}]}, [("user", "a"), ("assistant", "")]),
               ({"prompt": "p", "completion": tricky}, [("user", "p"), ("assistant", tricky)]),
               ({"instruction": "do", "input": "x", "output": "y"}, [("user", "do\n\nx"), ("assistant", "y")]),
               ({"messages": [{"role": "odd\nrole", "content": "t"}]}, [("odd\nrole", "t")]),
               ({"id": 7, "messages": [{"content": "a", "role": "user", "name": "n"}, {"content": "b", "role": "assistant"}], "meta": {"prompt": "m"}}, [("user", "a"), ("assistant", "b")]),
               ({"messages": [], "id": "e"}, []),
               ({"conversations": []}, []),
               ({"prompt": None, "completion": "c", "score": 0.5}, [("user", ""), ("assistant", "c")]),
               ({"messages": "not a list"}, None),
               ({"messages": [{"content": "a"}]}, None),
               ({"unknown": 1}, None)]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _) in enumerate(records)] + [(99, "no json"), (100, None)], "id long, record string")
    written = format_turns(canonical_turns(table)).withColumn("formatted", formatted_text())
    rows = {r["id"]: r for r in written.select("id", read_turns(F.col("formatted")).alias("turns"), loss_text().alias("loss")).collect()}
    for i, (_, turns) in enumerate(records):
        assert (rows[i]["turns"] and [tuple(t) for t in rows[i]["turns"]]) == turns
        assert turns is None or rows[i]["loss"] == "".join(t for role, t in turns if role == "assistant")
    assert rows[99]["turns"] is None and rows[100]["turns"] is None


def test_very_long_chats_are_read_whole(spark):
    # Made-up turns beyond the length at which parsers often stop.
    text = F.repeat(F.lit("ab"), 11_000_000)
    record = F.to_json(F.struct(F.array(F.struct(text.alias("content"), F.lit("user").alias("role")), F.struct(F.lit("c").alias("content"), F.lit("assistant").alias("role"))).alias("messages")))
    row = canonical_turns(spark.range(1).select(record.alias("record"))).select("layout", F.transform("turns", lambda t: F.length(t["text"])).alias("sizes")).first()
    assert (row["layout"], row["sizes"]) == ("messages", [22_000_000, 1])


def test_edit_distance_within_the_band():
    chance = random.Random(5)
    for _ in range(5000):
        a, b = sorted(("".join(chance.choices("ab", k=chance.randrange(1, 14))) for _ in range(2)), key=len)
        assert all(near(a, b, k) == (_small(a, b) <= k) for k in (1, 2, 3))


def test_lines_within_a_few_edits_are_duplicates(spark):
    chance = random.Random(8)
    base = [words(chance, 12) for _ in range(6)]
    edited = [base[0].replace("w", "v", 1), base[0][:-2], "x" + base[1][1:] + "y", base[2] + "abc", base[3]]
    texts = [None, "", "\n".join(base), "short", "\n".join([*edited, "short", " "]), "short"]
    found = {r["doc_id"]: r for r in duplicate_lines(documents(spark, texts)).collect()}
    lines = sorted({x for t in texts for x in lines_of((t or "").encode()) if len(x) >= 30}, key=len)
    linked = {x: sum(near(*sorted((x, y), key=len), 2) for y in lines if y != x) for x in lines}
    assert found[4]["duplicates"] == [0, 1, 2, 4, 5] and found[4]["first_ids"] == [2, 3]
    assert [found[i]["n_links"] for i in range(6)] == [sum(linked.get(x, 0) for x in lines_of((t or "").encode())) for t in texts]
    assert found[0]["n_lines"] == found[1]["n_lines"] == 0 and found[5]["duplicates"] == [0]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (201, 200)]
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_chosen_tags_have_the_highest_total_score():
    model, chance = Tagger(3, seed=2), np.random.default_rng(2)
    for length in (1, 2, 6):
        scores = chance.normal(size=(length, 3))
        total = lambda tags: sum(s[t] for s, t in zip(scores, tags, strict=True)) + sum(model.p["step"][a, b] for a, b in zip(tags, tags[1:]))
        assert tuple(model.best_tags(iter(scores))) == max(itertools.product(range(3), repeat=length), key=total)


def test_scores_of_a_long_stretch_equal_those_of_all_windows_together():
    """Also where one batch of windows ends and the next begins."""
    model, step = Tagger(3), WINDOW - OVERLAP
    for size in (1, WINDOW, BATCH * step, BATCH * step + OVERLAP, BATCH * step + OVERLAP + 1, 2 * BATCH * step + 50):
        text = "".join(random.Random(size).choices("0123456789@.-+ a", k=size))
        codes, total, weights = np.pad(encode(text), (0, WINDOW)), np.zeros((size + WINDOW, 3)), np.zeros(size + WINDOW)
        for start in range(0, max(1, size - OVERLAP), step):
            scores = model.scores(codes[None, start : start + WINDOW])[0]
            for i in range(WINDOW):
                total[start + i] += scores[i] * min(i + 1, WINDOW - i)
                weights[start + i] += min(i + 1, WINDOW - i)
        found = np.array(list(_scores(text, model)))
        assert found.shape == (size, 3) and np.allclose(found, total[:size] / weights[:size, None], atol=1e-4)
