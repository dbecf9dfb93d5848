"""Token files against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import token_files

# Made-up pieces that are easy to get wrong: special tokens in either case, contractions, marks, white space.
PIECES = [
    " ", "  ", "\n", "\t", "\x0b", "\xa0", "　", "The", "ing", "don't", "'LL", "É", "é", "日本", "𐍈", "😀", "İ", "ß", "ſ", "123", "4,5",
    "!", "...", "<|startoftext|>", "<|STARTOFTEXT|>", "<|endoftext|>", "</w>", "\x00", "\x1c", "\x85", "ि", "م", "_", "-",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_ids_equal_the_tokenizers_own(vocabulary):
    import pyarrow as pa

    draw = random.Random(12)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(4000)]
    ids, counts = token_files.WordEncoder(vocabulary).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(vocabulary)
    for text, found in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert found.tolist() == ids_of(tokenizer, text), repr(text)


def test_files_read_back_once_per_row(spark, vocabulary, tmp_path):
    long = "some long text 42 " * 500_000
    rows = [(7, long), (7, long), (7, long), (3, "a b"), (None, "no id"), (9, None), (5, ""), *((20 + i, f"word{i}") for i in range(50))]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, number int").repartition(6)
    token_files.write_token_files(table, vocabulary, str(tmp_path / "files"))
    found = sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "files")).collect()))
    tokenizer = Tokenizer.from_file(vocabulary)
    known = {text: np.array(ids_of(tokenizer, text), "<u4") for text in {t for _, t in rows}}
    expected, start = [], 0
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        expected.append((doc_id, start, len(known[text]), zlib.crc32(known[text].tobytes())))
        start += len(known[text])
    assert found == expected
