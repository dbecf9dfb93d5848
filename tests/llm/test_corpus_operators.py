"""Corpus operators on small tables that the tests build, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import decontamination, fertility, language, mixing, secrets, sharding, surrogates, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Columns that an operator does not ask for, some named like its own results.
SCHEMA = "doc_id bigint, text string, lang string, source string, size string, component string"
ODD = ["", None, " \n\t", "a", "one two three", "!!! ???", "word " * 4000, "same line\nsame line\n\nsame line"]
SYLLABLES = {"en": "th er on an re he in ed nd ha".split(), "de": "sch ein ung lich keit ver zu pf tz ge".split()}


def prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    made = [(prose(rng, lang, rng.randint(12, 90)), lang) for lang in ("en", "de") for _ in range(60)]
    made += [(text, None) for text in ODD] + [made[0]] * 3
    return [(i * 7 + 1, text, lang, None if i % 9 == 0 else f"s{i % 4}", "x", "y") for i, (text, lang) in enumerate(made)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_is_learned_from_text(documents, rows, empty):
    found = {r.doc_id: r for r in language.identify_languages(documents).collect()}
    assert len(found) == len(rows)
    for doc_id, text, lang, *_ in rows:
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert (found[doc_id].lang_pred == "und") == (not re.search("[a-z]", text or ""))
        assert lang is None or found[doc_id].lang_pred == lang
    assert language.identify_languages(empty).collect() == []


def test_rare_language_is_learned_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 200)
    rng = random.Random(6)
    made = [(i, prose(rng, "de" if i % 400 == 0 else "en", 30), "de" if i % 400 == 0 else "en") for i in range(12_000)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(table).collect()}
    assert all(found[i] == lang for i, _, lang in made if lang == "de")
    assert sum(found[i] == lang for i, _, lang in made) > 0.99 * len(made)


def test_shards_are_even_and_slots_have_no_gaps(documents, rows, empty):
    found = sharding.assign_shards(documents, 4).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(r.doc_id for r in found) == sorted(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(map(len, texts.values())) + 1
    assert all(abs(sizes[s] - sum(sizes.values()) / 4) <= longest for s in range(4))
    assert sharding.assign_shards(empty).collect() == []


def test_mix_meets_targets(documents, rows, empty):
    found = {r.doc_id: r for r in mixing.mix_sources(documents).collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(documents.repartition(7)).collect()}
    assert found == again and len(found) == len(rows)
    taken, target, largest = Counter(), {}, Counter()
    for doc_id, text, _, source, *_ in rows:
        r = found[doc_id]
        assert r.size == len(WORD.findall(text or "")) and r.taken == r.copies * r.size and r.copies <= 2
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
        assert r.target <= 2 * r.source_size + 1e-6
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found.values()))
    assert mixing.mix_sources(empty).collect() == []


def test_cube_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(0, 500, 3000), rng.random(3000)
    flown = mixing.fly(chances, sizes, 4)
    assert ((flown > 1e-9) & (flown < 1 - 1e-9)).sum() <= 2
    assert flown.sum() == pytest.approx(chances.sum()) and flown @ sizes == pytest.approx(chances @ sizes)


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    for ids in (np.array([7]), np.zeros(5000, int), rng.integers(0, 49408, 3001), np.append(rng.integers(0, 9, 1500), 2**32 - 1)):
        file = token_files.write_file(np.array([4, 9]), np.array([1, len(ids) - 1]), ids.astype(np.uint32))
        doc_ids, counts, back = token_files.read_file(file)
        assert (doc_ids.tolist(), counts.tolist(), back.tolist()) == ([4, 9], [1, len(ids) - 1], ids.tolist())


def test_token_files_hold_the_vocabularys_ids(spark, documents, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents, vocabulary, f"{tmp_path}/files")
    found = sorted(tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/files").collect())
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for (doc_id, text, *_), got in zip(sorted(rows), found):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert got == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, vocabulary, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").collect() == []


def test_quality_counts_and_bands(spark, documents, rows, empty):
    noise = [(9000 + i, f"x#{i}$q&%* " + " ".join(f"%{j}#z$" for j in range(40)), "en", *[None] * 3) for i in range(3)]
    held = documents.union(spark.createDataFrame(noise, SCHEMA))
    found = {r.doc_id: r for r in fertility.fertility_quality(held, os.environ["TOKENIZER_DIR"], "lang").collect()}
    for doc_id, text, lang, *_ in rows:
        words, covered = WORD.findall(text or ""), set()
        windows = Counter(zip(*(words[i:] for i in range(5))))
        for i in range(len(words) - 4):
            if windows[tuple(words[i : i + 5])] > 1:
                covered |= set(range(i, i + 5))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r.kept or lang is None
    assert not any(found[r[0]].kept for r in noise)
    assert fertility.fertility_quality(empty, os.environ["TOKENIZER_DIR"]).collect() == []


def test_rare_languages_are_not_judged_by_the_main_one(spark):
    # Invented texts of real words.
    words = {
        "en": "the people found their little house near water and another morning they would travel around world again".split(),
        "fi": "yhdessä käytännössä työskentelyä hyvää päivää kyllä näytelmän pöydällä äidinkieli löytyä tyttöjä myöhemmin".split(),
        "pl": "źdźbło chrząszcz wszczął grzęźnie żółć gęślą jaźń szczęście świadczyć krzyż łódź przyszłość".split(),
    }
    rng, rows = random.Random(4), []
    for lang, n in (("en", 3000), ("fi", 25), ("pl", 4)):
        rows += [(len(rows) + i, " ".join(rng.choices(words[lang], k=60)), lang) for i in range(n)]
    noise = [(9000 + i, " ".join(f"%{j}#z$" for j in range(40)), lang) for i, lang in enumerate(("en", "fi"))]
    table = spark.createDataFrame(rows + noise, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in fertility.fertility_quality(table, os.environ["TOKENIZER_DIR"], "lang").collect()}
    clean = [r for r in rows if not found[r[0]].base_failed]
    assert {lang for *_, lang in clean} == set(words) and all(found[r[0]].kept for r in clean if r[2] != "en")
    assert found[3000].band == "language fi" and not any(found[r[0]].kept for r in noise)


def test_one_more_text_of_a_language_changes_no_verdict(spark):
    # Invented texts: a language of few texts among many of another, with one text of mere signs.
    rng = random.Random(6)
    rows = [(i, prose(rng, "en", 60), "en") for i in range(300)]
    rows += [(1000 + i, prose(rng, "de", 60), "de") for i in range(21)] + [(2000, " ".join(f"%{j}#z$" for j in range(40)), "de")]
    verdicts = []
    for left_out in ([1000, 1001, 1002], [1000, 1001], [1000], []):
        table = spark.createDataFrame([r for r in rows if r[0] not in left_out], "doc_id bigint, text string, lang string")
        found = fertility.fertility_quality(table, os.environ["TOKENIZER_DIR"], "lang").where("doc_id > 1002").collect()
        assert {r.band for r in found} == {"language de"}
        verdicts.append(sorted((r.doc_id, r.kept) for r in found))
    assert all(v == verdicts[0] for v in verdicts) and [d for d, kept in verdicts[0] if not kept] == [2000]


def test_leaks_find_copies_and_paraphrases(spark, documents, empty):
    rng = random.Random(8)
    items = [(i, " ".join(f"{w}{rng.randrange(99)}" for w in prose(rng, "en", 40).split())) for i in range(6)] + [(7, None), (8, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    changed = [w if k % 8 else "other" for k, w in enumerate(items[1][1].split())]
    planted = [(9001, items[0][1]), (9002, " ".join(changed)), (9003, prose(rng, "en", 300) + "\n" + items[2][1] + ". " + prose(rng, "en", 300))]
    held = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id bigint, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(held, benchmark).collect()}
    assert found == {(9001, 0), (9002, 1), (9003, 2)}
    assert decontamination.benchmark_leaks(empty, benchmark).collect() == []
    assert decontamination.benchmark_leaks(documents, benchmark.where("item_id > 6")).collect() == []


def test_leaks_find_every_verbatim_copy(spark):
    # Items of few or everyday words, inside texts whose other words are rare.
    rng = random.Random(9)
    everyday = "the of and to in that is was for on with as by at from".split()
    items = [" ".join(rng.choices(everyday, k=rng.choice([3, 8, 20, 45]))) for _ in range(20)]
    around = [[f"{w}{rng.randrange(999)}" for w in prose(rng, "en", 120).split()] for _ in range(60)]
    texts = [" ".join([*rng.choices(everyday, k=30), *a[:60], *([items[i]] if i < 20 else []), *a[60:]]) for i, a in enumerate(around)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    held = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(held, benchmark).collect()}
    assert {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items) if f" {x} " in f" {t} "} <= found


def test_toxic_words_are_learned(spark, empty):
    # Invented insults in invented prose.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = prose(rng, "en", 40).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["zorgling", "fumblewit"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    network = toxicity.train(labelled.where("doc_id < 450"))
    texts = spark.createDataFrame([(9000 + i, t) for i, t in enumerate(ODD)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(labelled.select("doc_id", "text").union(texts), network).collect()}
    right = [found[i].predicted == toxic for i, _, toxic in rows[450:]]
    assert sum(right) >= 0.95 * len(right)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert toxicity.score_toxicity(empty, network).collect() == []


def test_secrets_by_ownership(spark, empty):
    # Invented credentials.
    live, example = "Zx9" + "aB3dE5fG7hJ9kL1mN3pQ5rS7tU9vW1x", "Qw1" + "eR2tY3uI4oP5aS6dF7gH8jK9lZ1xC2v"
    rows = [(1, f"é key {live} end", "r1", "o1"), (2, f"see {example}", "r2", "o1"), (3, f"or {example}", "r3", "o2"), (7, f"like {example}", "r4", "o2")]
    # The live one's document, copied into repositories of others.
    rows += [(8, rows[0][1], "r5", "o5"), (9, rows[0][1], "r6", "o6"), (10, rows[0][1], "r7", "o7")]
    rows += [(4, "secret:token:abcdefgh password = hunter22", "r1", "o1"), (5, None, None, None), (6, "AKIA" + "ABCDEFGH12345678", "r", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, repo string, owner string")
    found = {r.doc_id: [(f.kind, f.start, f.end, f.live) for f in r.findings] for r in secrets.find_secrets(table, "repo", "owner").collect()}
    assert found == {
        **{i: [("mixed", 6, 6 + len(live), True)] for i in (1, 8, 9, 10)}, 2: [], 3: [], 7: [], 4: [("assign", 22, 41, True)], 5: [], 6: [("access", 0, 20, True)],
    }
    assert secrets.find_secrets(empty, "source", "lang").collect() == []


def test_patterns_take_long_texts(spark):
    # Invented texts without spaces or full of numbers.
    texts = ["a" * 300_000, "12 " * 60_000, "a.b-" * 60_000, "Ab" * 100_000 + "@", "x@" + "y." * 60_000, "A1b" * 60_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, "k").collect()}
    assert all(len(found[i].text) == len(text) for i, text in enumerate(texts))
    assert [found[i].text for i in (0, 2, 3, 5)] == [texts[i] for i in (0, 2, 3, 5)]
    spans = {r.doc_id: len(r.findings) for r in secrets.find_secrets(table, "doc_id", "doc_id").collect()}
    assert spans == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # Invented persons and numbers.
    rows = [(1, "Write to Jo.Doe@mail.com or jo.doe@mail.com, call +49 170 1234567."), (2, "JO.DOE@MAIL.COM, 10.20.30.40 and 4111-1111-1111-1111"), (3, None), (4, "in 2019 we had 12 cats"), (5, "")]
    rows += [(10 + i, f"host 10.0.0.{i} user{i}@mail.com") for i in range(250)] + [(900, "Frau Schmidt met Herr Schmidt")]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    one, two = found[1].text.split(), found[2].text.split()
    assert one[2] == one[4].rstrip(",") == two[0].rstrip(",") and one[2].endswith("@example.org")
    assert re.search(r"\+\d\d \d{3} \d{7}\.$", found[1].text) and re.search(r" \d{4}-\d{4}-\d{4}-\d{4}$", found[2].text)
    assert (found[3].text, found[4].text, found[5].text) == (None, rows[3][1], "")
    made = [w for i in range(250) for w in found[10 + i].text.split() if w not in ("host",)]
    assert len(set(made)) == 500 and not set(made) & {w for _, t in rows[5:-1] for w in t.split()}
    assert found[900].text.split()[1] != "Schmidt" != found[900].text.split()[4] and found[900].n_entities == 2
    assert surrogates.replace_personal_data(empty, "k").collect() == []
