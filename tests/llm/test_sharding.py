"""Shards of a table in which one text has very many copies."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from orderlens.llm import sharding


@pytest.mark.parametrize("range_rows", [1_000_000, 4])
def test_only_the_hot_text_is_cut(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    draw = random.Random(9)
    hot = "a text with very many copies"
    texts = [hot] * 2000 + [f"text {draw.randrange(900)} " + "x" * draw.randrange(40) for _ in range(1500)]
    texts += [t for t in texts[2000:2300] for _ in range(3)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(5)).collect()
    shards_of, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in found:
        shards_of[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len(texts[r.doc_id]) + 1
    assert len(found) == len(rows)
    assert [t for t, s in shards_of.items() if len(s) > 1] == [hot]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / sharding.SHARDS and len(sizes) == sharding.SHARDS
