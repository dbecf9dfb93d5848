"""Near-duplicate components against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm import near_duplicates as module
from orderlens.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, component_id string"


def shingle_set(text: str | None) -> set:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def expected(rows: list) -> list:
    sets = [shingle_set(r[1]) for r in rows]
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] < label[i] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i], changed = label[j], True
    return sorted((r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, label))


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed, side", [(1, 2048), (2, 2048), (3, 5)])
def test_matches_brute_force(spark, monkeypatch, seed, side):
    monkeypatch.setattr(module, "_SIDE", side)
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    common = " ".join(f"licence{i}" for i in range(12))
    texts = [edited(rng, base, rng.randrange(0, 9)) for _ in range(60)]
    texts += [" ".join(f"x{rng.randrange(900)}" for _ in range(rng.randrange(5, 60))) + " " + common for _ in range(40)]
    texts += [texts[3], texts[3].upper(), "one two", "One  Two", "", " \t\n", None, "a", "word " * 3000, "word " * 2999]
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(chain[i * 4 : i * 4 + 60]) for i in range(30)]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "the same six words stand here"
    rows = [(5, text, None), (5, text, None), (None, text, None), (9, text, None), (9, "another text", None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, None, True), (9, 2, 5, False), (9, 1, 9, True)], key=str
    )
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_lists_meet_in_squares_once(spark, monkeypatch):
    monkeypatch.setattr(module, "_SIDE", 4)
    rows = [(1, i, i % 3, 0) for i in range(50)] + [(2, i, 0, 0) for i in range(9)] + [(3, 7, 1, 0), (3, 8, 0, 0)]
    outside, members = module._squares(spark.createDataFrame(rows, "list bigint, id bigint, component bigint, main bigint"))
    x, y = outside.select("list", "row", "column", "id"), members.select("list", "row", "column", F.col("id").alias("other"))
    met = sorted(tuple(r) for r in x.join(y, ["list", "row", "column"]).select("list", "id", "other").collect())
    assert met == sorted((a[0], a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] != a[3])
