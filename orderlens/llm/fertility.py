"""Quality rules on how public tokenizer vocabularies take to a text.

Ordinary text falls into tokens of a length typical for its script; noise,
markup and damaged encodings break into many short ones, need raw bytes, or
repeat a few tokens over and over.  Each text is measured by its characters per
token and the entropy of its tokens under a byte-level vocabulary, and by the
share of tokens that a second vocabulary can only spell as bytes.  Texts outside
the band of their language are rejected; the fewer texts a language has, the wider
its bands.  If the language is unknown, the band of the script counts, unless it is
mostly one language's: languages of one script differ widely in the length of their
tokens.

A band reaches from the median by a set number of median deviations, taken over
all texts, so it follows the corpus and not single texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Words, hashes, mix, portions, row_of, runs, split_words
from orderlens.session import reloaded

#: Letters that tell scripts apart, as RE2 classes; a text belongs to the one with most words.
SCRIPTS = {
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "greek": r"\p{Greek}",
    "arabic": r"\p{Arabic}",
    "han": r"\p{Han}",
}
WINDOW = 5
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A band over n texts is sqrt(1 + FEW / n) times as wide, as the median of few texts is uncertain.
FEW = 20
#: Median absolute deviations a text may lie from its language's or script's median.
DEVIATIONS = 8.0
#: Smallest half-width of each band, so that a uniform corpus doesn't reject slight differences.
LEAST_HALF_WIDTH = {"chars_per_token": 0.35, "byte_share": 0.05, "token_entropy": 0.15}
#: The upper half of a band is this many times as wide: a few long words lengthen the tokens of short texts.
UPPER = 3
#: Below this many words, bands widen with the square root, as averages over fewer words scatter more.
SHORT = 40
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def repeated_words(words: Words) -> np.ndarray:
    """Per text, its words that lie in a run of ``WINDOW`` words found twice or more in the text."""
    counts, n = np.diff(words.starts), len(words.codes)
    rows = row_of(words.starts)
    keys = rows.astype(np.uint64)
    for i in range(WINDOW):
        keys[: n - i] = mix(keys[: n - i] * np.uint64(0x9E3779B97F4A7C15) + words.codes[i:].astype(np.uint64))
    whole = np.arange(n) + WINDOW <= np.repeat(words.starts[1:], counts)
    places = np.flatnonzero(whole)
    order = np.argsort(keys[places])
    ordered = keys[places][order]
    same = ordered[1:] == ordered[:-1]
    twice = places[order[np.append(same, False) | np.insert(same, 0, False)]] if len(ordered) else places
    change = np.bincount(twice, minlength=n + 1) - np.bincount(twice + WINDOW, minlength=n + 1)[: n + 1]
    return np.bincount(rows, np.cumsum(change[:n]) > 0, len(counts)).astype(np.int64)


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


class Vocabularies:
    """Tokens of single words under a byte-level vocabulary and a vocabulary with byte fallback."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.byte_level = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def tokens(self, words: list[str]) -> list[list[int]]:
        return [self.byte_level.encode_ordinary(" " + word) for word in words]

    def byte_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per word, how many pieces it has and how many of them are raw bytes."""
        found = self.pieces.encode(words, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        return sizes, np.bincount(np.repeat(np.arange(len(found)), sizes), self.is_byte[flat], len(found))


def token_entropy(rows: np.ndarray, tokens: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the entropy of its tokens as a share of the most that as many tokens could have."""
    keys = rows * (1 << 20) + tokens
    keys.sort()
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(np.append(heads, len(keys)))
    owners = keys[heads] >> 20
    total = np.bincount(owners, times, texts)
    gathered = np.bincount(owners, times * np.log2(times), texts)
    most = np.log2(np.maximum(total, 2))
    return np.where(total > 1, (np.log2(np.maximum(total, 1)) - gathered / np.maximum(total, 1)) / most, 0.0)


MEASURED = (
    "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, chars_per_token double, byte_share double, token_entropy double"
)


def _measure(folder: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(folder)
        for batch in portions(batches):
            texts = batch.column("text")
            words = split_words(texts)
            n, rows, distinct = len(texts), row_of(words.starts), words.vocabulary.to_pylist()

            def summed(per_word: np.ndarray) -> np.ndarray:
                return np.bincount(rows, per_word[words.codes], n) if len(distinct) else np.zeros(n)

            found = vocabularies.tokens(distinct)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
            starts = np.cumsum(sizes) - sizes
            pieces, raw = vocabularies.byte_pieces(distinct) if distinct else (sizes, sizes)
            chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
            each = sizes[words.codes]
            tokens = flat[runs(starts[words.codes], each)]
            n_tokens, n_chars, n_pieces = summed(sizes), summed(chars), summed(pieces)
            held = np.stack(
                [summed(pc.match_substring_regex(words.vocabulary, c).to_numpy(zero_copy_only=False)) for c in SCRIPTS.values()]
            )
            script = np.where(held.max(axis=0) > 0, np.array(list(SCRIPTS), object)[held.argmax(axis=0)], "other")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("lang"),
                    pa.array(np.diff(words.starts)),
                    pa.array(n_chars.astype(np.int64)),
                    pc.count_substring_regex(texts, r"[#*$%&|<>]").fill_null(0).cast(pa.int64()),
                    pa.array([repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                    pa.array(repeated_words(words)),
                    pa.array(script, pa.string()),
                    pa.array(n_chars / np.maximum(n_tokens, 1)),
                    pa.array(summed(raw) / np.maximum(n_pieces, 1)),
                    pa.array(token_entropy(np.repeat(rows, each), tokens, n)),
                ],
                names=[c.split()[0] for c in MEASURED.split(", ")],
            )

    return measure


def fertility_quality(documents: DataFrame, vocabulary_folder: str, language: str | None = None) -> DataFrame:
    """Measures and verdict of every row of ``documents`` (``doc_id, text`` and the column named ``language``).

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` describe
    the text; ``base_failed`` marks fewer than ten words or more than a fifth
    of them in repeated runs.  ``kept`` is false for these and for texts whose
    ``chars_per_token``, ``byte_share`` or ``token_entropy`` lies outside their
    ``band``; ``outside`` names the first such measure.  ``band`` is the
    language or, if that is null, the script.  It is null, and only the base
    rules count, if one language has most of the script's texts.  Bands are taken over the texts that pass the base rules.  Null texts count
    as empty.  Repeated rows are judged alike.  Other columns are ignored.
    """
    spoken = (F.col(language) if language else F.lit(None)).cast("string").alias("lang")
    texts = documents.select("doc_id", "text", spoken)
    measured = reloaded(texts.mapInArrow(_measure(vocabulary_folder), MEASURED), "fertility")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    sound = judged.where(~F.col("base_failed"))
    spoken_by = sound.groupBy("script", "lang").agg(F.count(F.lit(1)).alias("n"))
    most = spoken_by.groupBy("script").agg(F.max(F.struct("n", "lang")).alias("most"), F.sum("n").alias("n"))
    led = most.where("2 * most.n > n AND most.lang IS NOT NULL").select("script", F.lit(True).alias("led"))
    # One row per script.
    judged = judged.join(F.broadcast(led), "script", "left")
    script = F.when(F.col("led").isNull(), F.col("script"))
    judged = judged.withColumn("band", F.coalesce(F.concat(F.lit("language "), "lang"), script))
    names = list(LEAST_HALF_WIDTH)
    # A text counts for the band of its script even if its language has one.
    members = judged.where(~F.col("base_failed")).select(
        *names, F.explode(F.array_compact(F.array_distinct(F.array("script", "band")))).alias("band")
    )
    # One row per language and script.
    middles = members.groupBy("band").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"{c}_mid") for c in names])
    near = members.join(F.broadcast(middles), "band")
    widths = near.groupBy("band").agg(
        F.sqrt(1 + FEW / F.count(F.lit(1))).alias("unsure"),
        *[F.first(f"{c}_mid").alias(f"{c}_mid") for c in names],
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"{c}_mid")), 0.5, 1000).alias(f"{c}_off") for c in names],
    )
    named, scatter = [], F.sqrt(F.greatest(F.lit(1.0), SHORT / F.greatest("n_words", F.lit(1))))
    for c, least in LEAST_HALF_WIDTH.items():
        off, width = F.col(c) - F.col(f"{c}_mid"), F.greatest(F.col(f"{c}_off") * DEVIATIONS, F.lit(least)) * scatter * F.col("unsure")
        named.append(F.when((off < -width) | (off > UPPER * width), F.lit(c)))
    outside = F.coalesce(*named)
    ruled = judged.join(F.broadcast(widths), "band", "left").withColumn("outside", outside)
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("outside").isNull()).alias("kept"),
        "script", "band", "chars_per_token", "byte_share", "token_entropy", "outside",
    )


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Tokenizer-based quality verdict of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return fertility_quality(documents, os.environ["TOKENIZER_DIR"], "lang")
