"""Toxicity of invented words in several languages, learned from few labels.  All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from orderlens.llm import toxicity

SYLLABLES = {"one": "ba de fi go lu ma".split(), "two": "kra sto plu gri tro ske".split(), "three": "éo uà ïe ôa èu oé".split()}


def made_up(rng: random.Random, lang: str, toxic: bool) -> str:
    """Common words end in -n; toxic ones share a stem of their language and have many forms."""
    parts = SYLLABLES[lang]
    words = [rng.choice(parts) + rng.choice(parts) + "n" for _ in range(rng.randint(20, 80))]
    for _ in range(4 if toxic else 0):
        words[rng.randrange(len(words))] = parts[0] + "zz" + rng.choice(parts) + rng.choice(parts)
    return " ".join(words)


def test_every_language_is_learned_and_odd_rows_are_scored(spark, tmp_path):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(1500):
        lang, toxic = rng.choices([*SYLLABLES], [8, 1, 1])[0], rng.random() < 0.2
        rows.append((i, made_up(rng, lang, toxic), lang, "x"))
        labels.append((i, int(toxic), 1))
    odd = [(5000, None, None, "x"), (5001, "", "one", "x"), (5002, " ban" * 400_000, "one", "x"), (5003, "!!!", None, "x"), (None, "ban", None, "x")]
    spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert not any(r.predicted for r in found if r.doc_id is None or r.doc_id >= 5000)
    predicted, right = {r.doc_id: r.predicted for r in found if r.held_out}, Counter()
    for (i, _, lang, _), (_, toxic, _) in zip(rows, labels):
        if i in predicted:
            right[lang, toxic, predicted[i] == toxic] += 1
    for lang in SYLLABLES:
        assert right[lang, 1, True] > right[lang, 1, False] and right[lang, 0, True] > 20 * right[lang, 0, False], right


def test_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    texts = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id bigint, text string")
    assert len(toxicity.score_toxicity(texts, toxicity.train(empty)).collect()) == 2


def test_every_labelled_text_is_learned(spark, monkeypatch):
    rng = random.Random(5)
    common = [(i, made_up(rng, "one", i % 4 == 0), int(i % 4 == 0), "one") for i in range(9000)]
    texts = spark.createDataFrame(common, "doc_id bigint, text string, toxic int, lang string").repartition(4)
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 3000)
    seen, thresholds = [], []
    fit_weights, fit_thresholds = toxicity.fit_weights, toxicity.fit_thresholds
    monkeypatch.setattr(toxicity, "fit_weights", lambda t, *n: seen.append((t.count(), sum(n))) or fit_weights(t, *n))
    monkeypatch.setattr(toxicity, "fit_thresholds", lambda n, t: thresholds.append(t.count()) or fit_thresholds(n, t))
    network = toxicity.train(texts)
    assert seen[0][0] == seen[0][1] and seen[0][0] + thresholds[0] == 9000
    new = [(i, made_up(rng, "one", i % 2 == 0)) for i in range(400)]
    found = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id bigint, text string"), network).collect()
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in found) > 390


def test_texts_stay_in_place_while_labels_are_joined(spark, monkeypatch, capsys):
    rng = random.Random(7)
    texts = spark.createDataFrame([(i, made_up(rng, "one", i % 3 == 0), "one") for i in range(600)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 900, 2)], "doc_id bigint, toxic int")
    stored, reloaded = [], toxicity.reloaded
    monkeypatch.setattr(toxicity, "reloaded", lambda df, name: stored.append(df) or reloaded(df, name))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        toxicity.train(texts, labels)
        assert stored[0].count() == 300 and stored[0].where("toxic = 1").count() == 100
        stored[0].explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [step for step in capsys.readouterr().out.split("\n\n") if "Exchange\n" in step]
    assert any("words#" in step for step in moved) and not any("text#" in step for step in moved)
