"""Each way of finding benchmark items on its own, and the word checks against plain versions.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm import decontamination


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("th er on an re he in ed nd ha st or".split(), k=rng.randint(2, 4))) for _ in range(words)]


def loosened(words: list[str]) -> list[str]:
    """The words with another one after every second, so that no three of them stand in a row."""
    return [w for i in range(0, len(words), 2) for w in (*words[i : i + 2], f"extra{i}")]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(17)
    items = [(i, prose(rng, rng.randint(24, 60))) for i in range(60)]
    rows = []
    for i, words in items:
        text = prose(rng, 200)
        text[100:100] = words if i % 2 else loosened(words)
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(prose(rng, 250))) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    return documents, spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id bigint, text string")


def found(tables) -> tuple[int, int]:
    """Copies and loosened items found; nothing else may be."""
    pairs = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(*tables).collect()}
    assert all(doc == item for doc, item in pairs)
    return sum(i % 2 for i, _ in pairs), sum(1 - i % 2 for i, _ in pairs)


def test_both_ways_together_find_all(tables):
    copies, loose = found(tables)
    assert copies == 30 and loose >= 28


def test_latent_search_alone_finds_copies_and_rewordings(tables, monkeypatch):
    monkeypatch.setattr(decontamination, "_copies", lambda *_: np.empty((0, 3), np.int64))
    copies, loose = found(tables)
    assert copies >= 28 and loose >= 28


def test_word_runs_alone_find_only_copies(tables, monkeypatch):
    monkeypatch.setattr(decontamination, "NEAR", 2.0)
    assert found(tables) == (30, 0)


def test_results_do_not_depend_on_blocks(tables, monkeypatch):
    whole = found(tables)
    monkeypatch.setattr(decontamination, "ITEMS", 7)
    assert found(tables) == whole


def test_common_subsequence_equals_the_textbook_table():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 30)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def test_an_item_that_repeats_few_words(spark):
    item = "yes no " * 15 + "then at last a very different ending came"
    text = "some words before " + "yes no " * 15 + "then at last a quite different ending came and more words after it"
    documents = spark.createDataFrame([(1, text), (2, "nothing of the kind " * 20)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, " ")], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents, benchmark).collect()] == [(1, 5)]
