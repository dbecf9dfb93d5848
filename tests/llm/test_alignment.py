"""Token alignment against whole-text encodings compared place by place."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from orderlens.llm.alignment import Aligner, align_tokenizers, token_groups

# Made-up pieces that tokenizers treat specially: white space of several kinds,
# characters of up to four bytes, markers that look like special tokens.
PIECES = [
    " ", "  ", "\n", "\t", "a", "The", "ing", " the", "é", "é", "日", "本", "𐍈", "😀", "👩‍👩‍👧", "\x1c", "\x85", "　", "\xa0",
    "▁", "!", "...", "==", "23", "_", "<s>", "<|endoftext|>", "<0x0A>", "'ll", "\r\n", "\x00", "ß", "ﬁ", "م", "ि", "    ",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(files):
    return Aligner(*files)


def groups_of(aligner: Aligner, text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Groups from the bytes of all tokens of the whole text."""
    if not text:
        return []
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    ends = []
    for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return []
        place, side = 0, {}
        for k, i in enumerate(ids):
            place += len(table[i])
            side[place] = k + 1
        ends.append(side)
    found, x, y = [], 0, 0
    for place in sorted(set(ends[0]) & set(ends[1])):
        found.append((a[x : ends[0][place]], b[y : ends[1][place]], place))
        x, y = ends[0][place], ends[1][place]
    return found


def written(groups) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups)


def random_texts(n: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(n)]


def test_pieces_join_to_the_encoding_of_whole_texts(aligner):
    texts = random_texts(4000)
    found = [";".join(aligner.groups[p] for p in held.tolist()) for held in aligner.pieces(texts)]
    assert found == [written(groups_of(aligner, t)) for t in texts]


def test_every_count_equals_a_plain_recount(spark, files, aligner):
    texts = [*random_texts(60), None, "", "a▁b", "the cat and the dog", "the cat and the dog", "word " * 30_000]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, links string").repartition(3)
    groups = [groups_of(aligner, t) for t in texts]
    links = [Counter((x, y) for a, b, _ in g for x in a for y in b) for g in groups]
    counts = Counter(pair for held in links for pair in held)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    expected = []
    for (doc_id, *_), g, held in zip(rows, groups, links):
        best = sum(n for (x, y), n in held.items() if counts[x, y] == highest[x])
        total = sum(n * counts[pair] for pair, n in held.items())
        sizes = [sum(len(part[side]) for part in g) for side in (0, 1)]
        digest = hashlib.sha256(written(g).encode()).hexdigest() if g else ""
        expected.append((doc_id, *sizes, len(g), sum(held.values()), best, total, digest))
    found = [tuple(r) for r in align_tokenizers(df, *files).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_rare_links_are_joined_like_frequent_ones(spark, files, monkeypatch):
    df = spark.createDataFrame(list(enumerate(random_texts(40))), "doc_id bigint, text string")
    whole = sorted(map(tuple, align_tokenizers(df, *files).collect()))
    monkeypatch.setattr("orderlens.llm.alignment.BROADCAST_LINKS", 20)
    assert sorted(map(tuple, align_tokenizers(df, *files).collect())) == whole


def test_group_ends_are_byte_offsets(spark, files, aligner):
    texts = [*random_texts(50), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in token_groups(df, *files).collect():
        groups = groups_of(aligner, texts[row.doc_id])
        assert (row.groups, row.ends) == (written(groups), [end for *_, end in groups])


def test_no_rows(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string"), *files).count() == 0
