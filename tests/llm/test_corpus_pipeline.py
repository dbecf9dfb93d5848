"""The corpus pipeline on tables without labels, with missing and with repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


def text(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30))


def test_every_row_is_decided_on_its_own(spark, tmp_path):
    rng = random.Random(1)
    rows = [(None if i < 5 else 7 if i < 11 else i, text(rng), None, "a") for i in range(40)]
    rows += [(50, "!!! 123", None, "a"), rows[20], (60, rows[21][1], None, "a")]
    spark.createDataFrame([(1, rows[12][1])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def texts(df) -> Counter:
        return Counter(r.text for r in df.collect())

    spoken = pipeline.with_known_language(spark, docs, str(tmp_path))
    assert texts(spoken) == Counter(r[1] for r in rows if r[0] != 50)
    single = pipeline.without_near_duplicates(spark, spoken, str(tmp_path))
    assert texts(single) == Counter(r[1] for r in rows[:40])
    clean = pipeline.without_benchmark_items(spark, single, str(tmp_path))
    assert texts(clean) == Counter(r[1] for r in rows[:40] if r != rows[12])
    mixed = texts(pipeline.mixed_sources(spark, clean, str(tmp_path)))
    # The mix holds one and a half times the words of its only source.
    assert max(mixed.values()) <= 2 and abs(mixed.total() - 1.5 * 39) <= 1
    assert pipeline.run(spark, str(tmp_path)).count() == mixed.total()
