"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is described by the TF-IDF weights of the character n-grams inside its
words.  Weights are learned with follow-the-regularised-leader updates under an
elastic-net penalty, which leaves most n-grams at exactly zero, and the scores
are then calibrated by one temperature on texts the weights were not fitted to.

An n-gram lies inside one word, so each distinct word of a batch is scored once
and a text's score is the sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.words import mix, portions, row_of, runs, split_words

#: Characters in the longest n-grams; all shorter ones count too.
LONGEST = 3
BUCKETS = 1 << 16
#: About this many labelled texts, drawn by a hash of their id, train the weights.
TRAINING_TEXTS = 2000
#: Of each language at least about this many are drawn, or all it has, so that none is lost in a large table.
LANGUAGE_TEXTS = 50
UNKNOWN = "und"
#: Bytes of text handled at once, which bounds the memory of a task.
PORTION = 4 << 20


class LanguageModel(NamedTuple):
    """``weights[i, language]`` of n-gram ``buckets[i]``, with its inverse document frequency already multiplied in.

    Only n-grams with a weight for some language are kept.
    """

    languages: list[str]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word's character n-grams, and where each word's begin.

    Words are lower-cased and marked at both ends, so ``_de_`` differs from ``de`` inside a word.
    """
    marked = pc.binary_join_element_wise("_", pc.utf8_lower(vocabulary), "_", "")
    points = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    sizes = [np.maximum(lengths - order, 0) for order in range(LONGEST)]
    starts = np.concatenate([[0], np.cumsum(sum(sizes))])
    buckets, rolled, ahead = np.empty(starts[-1], np.int32), np.zeros(len(points), np.uint64), starts[:-1]
    for order, size in enumerate(sizes):
        n = max(0, len(points) - order)
        rolled[:n] = mix(rolled[:n] * np.uint64(0x9E3779B97F4A7C15) + points[order:] + np.uint64(1))
        buckets[runs(ahead, size)] = rolled[runs(begins, size)] % np.uint64(BUCKETS)
        ahead = ahead + size
    return buckets, starts


def _text_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the n-gram buckets of its distinct words, and how often the text has the word of each."""
    words = split_words(texts)
    buckets, starts = ngrams(words.vocabulary)
    for begin, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        used, times = np.unique(words.codes[begin:end], return_counts=True)
        sizes = starts[used + 1] - starts[used]
        yield buckets[runs(starts[used], sizes)], np.repeat(times, sizes)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each n-gram bucket, summed over this task; bucket -1 counts the texts."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    mark = np.zeros(BUCKETS, bool)
    for batch in portions(batches, most=PORTION):
        for buckets, _ in _text_ngrams(batch.column("text")):
            mark[:] = False
            mark[buckets] = True
            seen[np.flatnonzero(mark)] += 1
        texts += batch.num_rows
    held = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1)), pa.array(np.append(seen[held], texts))], names=["bucket", "texts"]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-gram buckets of each text and their counts; a last bucket, ``BUCKETS``, stands for the bias."""
    for batch in portions(batches, most=PORTION):
        buckets, counts = [], []
        for found, times in _text_ngrams(batch.column("text")):
            totals = np.bincount(found, times, BUCKETS)
            held = np.flatnonzero(totals)
            buckets.append(np.append(held, BUCKETS).astype(np.int32))
            counts.append(np.append(totals[held], 0).astype(np.float32))
        starts = pa.array(np.cumsum([0, *map(len, buckets)]), pa.int32())
        lists = (pa.ListArray.from_arrays(starts, pa.array(np.concatenate(x))) for x in (buckets, counts))
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("lang"), *lists], names=["place", "lang", "buckets", "counts"])


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
    passes: int = 2,
) -> np.ndarray:
    """Weights ``[BUCKETS + 1, classes]`` of a multinomial regression; the last row is the bias.

    Each example updates only the n-grams it holds, with a step size of its
    own per weight.  Weights whose accumulated gradient stays within ``l1``
    are exactly zero; ``l2`` shrinks the others.
    """
    z, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def current(held: np.ndarray) -> np.ndarray:
        near, grown = z[held], squares[held]
        return np.where(np.abs(near) > l1, (np.sign(near) * l1 - near) / ((beta + np.sqrt(grown)) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)).tolist():
            held, values = rows[i]
            weights = current(held)
            scores = values @ weights
            chance = np.exp(scores - scores.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            gradient = values[:, None] * chance
            grown = squares[held]
            step = (np.sqrt(grown + gradient**2) - np.sqrt(grown)) / alpha
            z[held] += gradient - step * weights
            squares[held] = grown + gradient**2
    return current(np.arange(BUCKETS + 1))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which ``scores`` give the labels the highest likelihood."""

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1)
        return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]))

    return min(np.geomspace(0.2, 20, 80).tolist(), key=loss) if len(labels) else 1.0


def _fitter(idf: np.ndarray):
    """Fit a model to all rows of :func:`_features` in one task and give it as one row."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = pa.Table.from_batches(batches).combine_chunks()
        buckets, counts = (sample.column(c).combine_chunks() for c in ("buckets", "counts"))
        starts = buckets.offsets.to_numpy().astype(np.int64)
        flat = buckets.values.to_numpy()
        weighted = counts.values.to_numpy() * np.append(idf, 0)[flat].astype(np.float32)
        sums = np.add.reduceat(weighted, starts[:-1])
        weighted *= np.repeat(20 / np.maximum(sums, 1e-9), np.diff(starts)).astype(np.float32)
        weighted[starts[1:] - 1] = 1
        # The same sample gives the same weights in whatever order it arrives.
        names, places = (sample.column(c).to_pylist() for c in ("lang", "place"))
        order = sorted(range(len(names)), key=lambda i: (names[i], places[i]))
        rows = [(flat[starts[i] : starts[i + 1]], weighted[starts[i] : starts[i + 1]]) for i in order]
        names = [names[i] for i in order]
        languages = sorted(set(names))
        labels = np.array([languages.index(x) for x in names], np.int64)
        # Every fifth text of each language, so that a language with few texts is still learned.
        aside = (np.arange(len(rows)) - np.searchsorted(labels, labels)) % 5 == 4 if len(rows) >= 50 else np.zeros(len(rows), bool)
        fitted = fit_ftrl([r for r, a in zip(rows, aside) if not a], labels[~aside], len(languages))
        scores = np.array([values @ fitted[held] for (held, values), a in zip(rows, aside) if a])
        temperature = calibrate(scores, labels[aside]) if len(scores) else 1.0
        used = np.flatnonzero((fitted[:-1] != 0).any(axis=1))
        packed = (used, fitted[used] * idf[used, None] * 20, fitted[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([languages]), *(pa.array([x.tobytes()], pa.binary()) for x in packed), pa.array([temperature])],
            names=["languages", "buckets", "weights", "bias", "temperature"],
        )

    return fit


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``); rows without language or text are ignored.

    Document frequencies are counted over every row.  The weights are fitted
    on about ``TRAINING_TEXTS`` whole texts, and more where a language would have
    fewer than ``LANGUAGE_TEXTS`` of them; the temperature on a fifth of them that
    the weights do not see.  One task fits them to the n-gram counts of these texts,
    at most ``BUCKETS`` numbers each; only the finished weights reach the driver.
    """
    usable = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counted = usable.select("text").mapInArrow(_frequencies, "bucket bigint, texts bigint")
    counts = counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    held, seen = (counts.column(c).to_numpy() for c in ("bucket", "texts"))
    texts = int(seen[held == -1].sum())
    idf = np.full(BUCKETS, math.log(texts + 1) + 1)
    idf[held[held >= 0]] = np.log((texts + 1) / (seen[held >= 0] + 1)) + 1
    if not texts:
        return LanguageModel([], idf, np.empty(0, np.int64), np.zeros((0, 0)), np.zeros(0), 1.0)

    quota = F.greatest(F.lit(TRAINING_TEXTS / texts), LANGUAGE_TEXTS / F.count(F.lit(1)))
    shares = usable.groupBy("lang").agg(quota.alias("share"))
    # Rows without id are told apart by their text.
    place = F.pmod(F.xxhash64(F.lit("language"), F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 << 30))
    drawn = usable.join(F.broadcast(shares), "lang").where(place < F.col("share") * (1 << 30) + 1)
    sample = drawn.select(F.xxhash64("text").alias("place"), "lang", "text").mapInArrow(
        _features, "place bigint, lang string, buckets array<int>, counts array<float>"
    )
    schema = "languages array<string>, buckets binary, weights binary, bias binary, temperature double"
    row = sample.repartition(1).mapInArrow(_fitter(idf), schema).first()
    buckets, weights, bias = np.frombuffer(row.buckets, np.int64), np.frombuffer(row.weights), np.frombuffer(row.bias)
    return LanguageModel(row.languages, idf, buckets, weights.reshape(len(buckets), -1), bias, row.temperature)


def predict(texts: pa.Array, model: LanguageModel) -> pd.DataFrame:
    """``lang_pred, score`` of each text; a null text or one without a letter is ``und`` with score 0."""
    words = split_words(texts)
    buckets, starts = ngrams(words.vocabulary)
    owners, size = row_of(starts), len(words.vocabulary)
    kept = np.full(BUCKETS, len(model.buckets))
    kept[model.buckets] = np.arange(len(model.buckets))
    weighted = (np.append(column, 0.0)[kept] for column in model.weights.T)
    totals = [np.bincount(owners, values[buckets], size) for values in (*weighted, model.idf)]
    totals.append(pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(zero_copy_only=False))
    rows = row_of(words.starts)
    sums = np.stack([np.bincount(rows, t[words.codes], len(texts)) for t in totals], axis=1)
    known = (sums[:, -1] > 0) & bool(model.languages)
    if not model.languages:
        return pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(sums))})
    scores = (sums[:, :-2] / np.maximum(sums[:, -2:-1], 1e-9) + model.bias) / model.temperature
    chance = np.exp(scores - scores.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    best = chance.argmax(axis=1)
    return pd.DataFrame(
        {
            "lang_pred": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
            "score": np.where(known, chance.max(axis=1), 0.0),
        }
    )


def _predictor(model: LanguageModel, keep: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most=PORTION):
            found = pa.RecordBatch.from_pandas(predict(batch.column("text"), model), preserve_index=False)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *found.columns], names=[*keep, "lang_pred", "score"]
            )

    return score


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is set aside from learning: the CRC-32 of its id as text is a multiple of five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learnable(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that languages are learned from."""
    return documents.where(~held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())


def identify_languages(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``documents`` (``doc_id, text, lang``).

    Learns from the rows that are not held out and have a text and a language,
    then predicts from the text alone.  ``score`` is the calibrated chance of
    ``lang_pred``.  Null texts and texts without a letter give ``und`` and 0, as
    do all texts if nothing could be learned.  Rows without id take part in
    learning.  The columns named in ``carried`` follow ``doc_id``; others are ignored.
    """
    model = train(learnable(documents.select("doc_id", "text", "lang")))
    keep = ["doc_id", *[c for c in carried if c != "doc_id"]]
    used = documents.select(*keep, held_out().alias("held_out"), *([] if "text" in keep else ["text"]))
    given = used.select(*keep, "held_out").schema
    return used.mapInArrow(
        _predictor(model, [*keep, "held_out"]), StructType(given.fields).add("lang_pred", "string").add("score", "double")
    )


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
