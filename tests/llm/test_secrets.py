"""Found secrets against patterns applied text by text.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from orderlens.llm import secrets

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
PIECES = [
    "password", "PassWD", "api_key", "apikey", "token", "=", ":", " ", "  ", "'", '"', "abc", "hunter22", "AKIA", "ABCD1234" * 2, "0a1b2c3d" * 3,
    "é", "日", "\n", "+/=", "😀", "ſecret", "toKen", ".", "f" * 23,
]


def plain(text: str | None) -> list[tuple[str, int, int]]:
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_base_findings_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(21)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 25))) for _ in range(1500)] + [None, "", "x " * 200_000 + "token=abcdef"]
    rows = [(i, t, f"s{i % 5}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        expected, row = plain(text), found[i]
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for k, *_ in expected) for kind in PATTERNS], repr(text)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest(), repr(text)
        assert set(filter(None, written.split(","))) <= set(row.spans.split(","))
