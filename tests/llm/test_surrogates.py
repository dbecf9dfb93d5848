"""Surrogates for personal data.  All persons, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

import pytest

from orderlens.llm import surrogates


def replaced(spark, *texts) -> list:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in sorted(surrogates.replace_personal_data(table, "k").collect())]


def test_dates_versions_and_amounts_stay(spark):
    texts = [
        "on 2019-10-11 12:30 and 11.10.2019", "version 1.2.3.4 and v10.20.30.40", "2018 2019 2020 2021 were years", "pages 100-2000",
        "it cost 1,234,567.89 or 1 000 000", "at 12:30:45, 1573468200123 ms", "chapter 01/2019, call 2019-10-11", "999.1.2.3 is no host", "No 12345678",
    ]
    assert replaced(spark, *texts) == texts


@pytest.mark.parametrize(
    "number",
    ["+1 (017) 555-7713", "+49 170 1234567", "555-1234", "(030) 1234567", "212-555-0199", "4111 1111 1111 1111", "9807915762804490", "3782-822463-10005"],
)
def test_numbers_keep_their_format(spark, number):
    found, kept = replaced(spark, f"it is {number}, or {number} 97.51.17.173.", "Telefon: 44 55 66")
    first, second = re.fullmatch(r"it is (.*), or (.*) 10\.\d+\.\d+\.\d+\.", found).groups()
    assert first == second != number and re.sub(r"\d", "9", first) == re.sub(r"\d", "9", number)
    assert re.fullmatch(r"Telefon: \d\d \d\d \d\d", kept) and kept != "Telefon: 44 55 66"


def test_whole_names_and_later_mentions_change_together(spark):
    found = replaced(
        spark,
        "Mr John Smith came. Later Smith and John left; Smithson stayed.",
        "Frau Anna-Lena Weber sah Herr Weber. Weber ging.",
        "The blacksmith met Mrs. Jones",
        "王小明先生说话。王小明走了。",
        "قال السيد محمد نعم ثم ذهب محمد",
    )
    one = re.fullmatch(r"Mr (\w+) (\w+) came\. Later (\w+) and (\w+) left; Smithson stayed\.", found[0]).groups()
    assert one[0] == one[3] and one[1] == one[2] and not {"John", "Smith"} & set(one)
    assert "Weber" not in found[1] and "Lena" not in found[1]
    assert found[2].startswith("The blacksmith met Mrs. ") and "Jones" not in found[2]
    assert "王小明" not in found[3] and "先生说话。" in found[3] and "محمد" not in found[4]


def test_more_addresses_than_short_stand_ins(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "OCTETS", 3)
    found = replaced(spark, *(f"10.9.{i // 200}.{i % 200}" for i in range(600)))
    assert len(set(found)) == 600 and any(f.startswith("2001:db8:") for f in found)


def test_a_secret_key_is_drawn_if_none_is_set(spark, tmp_path):
    spark.createDataFrame([(1, "call +1 (017) 555-7713")], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = {surrogates.documents_without_personal_data(spark, str(tmp_path)).first().text for _ in range(2)}
    assert len(texts) == 2
