"""Toxicity scores from a small convolutional text classifier.

Words are hashed to learned embeddings, each the sum of one for the word and one
for its first letters, so that its other forms are known too.  Filters of several widths slide over the
words of a text, each keeps its strongest response anywhere in the text, and a
logistic layer turns these into one score.  The network learns from all labelled
texts: in each round, every task trains a copy with numpy on the texts it holds, and the
copies' changes are averaged.

Languages differ in how strongly the network responds, so each gets a threshold of its
own, found on the fifth of all labelled texts that training does not see, and scores are
shifted to put that threshold at 0.5.  A text's language is told from its function words,
which are learned from all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import hashes, mix, portions, row_of, split_words
from orderlens.session import reloaded

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Letters of a word's stem.
STEM = 4
#: Texts that one task trains on, in as many tasks as that takes, up to ``MOST_TASKS``; beyond, tasks get more texts.
TASK_TEXTS, MOST_TASKS = 16_000, 256
#: How often training goes over all texts and averages the tasks' changes.  Each time, tasks repeat
#: their texts, up to 4 times, if training would see fewer than ``SEEN_TEXTS`` otherwise.
ROUNDS, SEEN_TEXTS = 3, 48_000
#: Parts in which the changes of the network are averaged.
PARTS = 8
#: A language with this many texts gets a threshold of its own, and this many words to tell it by.
LANGUAGE_TEXTS, FUNCTION_WORDS = 40, 30
#: Scores are told apart by this much when thresholds are set.
SCORE_STEP = 1 / 256
#: Words looked at together.
TILE = 1 << 15


class Network(NamedTuple):
    """``table`` holds the response of every position of every filter (rows) to each bucket; the logistic layer follows.

    ``languages[i]`` marks the buckets of a language's function words; its threshold
    is ``thresholds[i]``, and the last threshold serves all other texts.
    """

    table: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray


def _cells() -> int:
    return sum(WIDTHS) * FILTERS


def _responses(words: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Responses of each filter (rows) at each word, from those of its positions (rows of ``words``).

    A filter needs as many words as it is wide within its text.
    """
    found = np.zeros((len(WIDTHS) * FILTERS, words.shape[1]), np.float32)
    cell = 0
    for k, width in enumerate(WIDTHS):
        total = found[k * FILTERS : (k + 1) * FILTERS]
        for offset in range(width):
            total[:, : max(0, words.shape[1] - offset)] += words[cell : cell + FILTERS, offset:]
            cell += FILTERS
        total[:, np.flatnonzero(room < width)] = -np.inf
    return found


def _summed(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """``rows`` added up by their place among ``size``."""
    return np.stack([np.bincount(places, column, size) for column in rows.T], axis=1)


def _room(starts: np.ndarray) -> np.ndarray:
    """Words from each word to the end of its text."""
    return np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])


def _strongest(table: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's strongest response of every filter, and the place of the word where it begins."""
    pooled = np.full((len(starts) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
    places = np.repeat(starts[:-1, None], pooled.shape[1], axis=1)
    room, over = _room(starts), max(WIDTHS) - 1
    for begin in range(0, len(codes), TILE):
        end = min(begin + TILE, len(codes))
        found = _responses(table.take(codes[begin : end + over], axis=1), room[begin : end + over])
        for row in range(int(np.searchsorted(starts, begin, "right")) - 1, int(np.searchsorted(starts, end))):
            first, last = max(starts[row], begin), min(starts[row + 1], end)
            if first < last:
                own = found[:, first - begin : last - begin]
                place = own.argmax(axis=1)
                best = own[np.arange(len(own)), place]
                places[row] = np.where(best > pooled[row], first + place, places[row])
                pooled[row] = np.maximum(best, pooled[row])
    return pooled, places


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per word, ``BUCKETS`` times its own bucket plus that of its stem, and each text's start.  Codes fit 32 bits."""
    words = split_words(pc.utf8_lower(texts))
    plain = pc.utf8_trim(words.vocabulary, ".,;:!?\"'()[]|*#$%&")
    stems = mix(hashes(pc.utf8_slice_codeunits(plain, 0, STEM)) + np.uint64(1))
    codes = (mix(hashes(plain)) % np.uint64(BUCKETS)).astype(np.int64) * BUCKETS + (stems % np.uint64(BUCKETS)).astype(np.int64)
    return codes[words.codes], words.starts


def spoken(languages: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each text's language as a place in ``languages``, or their number if it has no known function word."""
    rows = row_of(starts)
    votes = np.array([np.bincount(rows, held[codes // BUCKETS], len(starts) - 1) for held in languages])
    return np.where(votes.max(axis=0) > 0, votes.argmax(axis=0), len(languages)) if len(votes) else np.zeros(len(starts) - 1, int)


def _weights(flat: np.ndarray) -> list[np.ndarray]:
    """Embedding, filters, their bias, output and its bias as views into one array."""
    shapes = [(BUCKETS, SIZE), (SIZE, _cells()), (len(WIDTHS) * FILTERS,), (len(WIDTHS) * FILTERS,), (1,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def first_weights(toxic: int, others: int) -> np.ndarray:
    """Where training begins, as one array."""
    draw = np.random.default_rng(3)
    cells, filters = _cells(), len(WIDTHS) * FILTERS
    parts = [draw.normal(0, 0.1, BUCKETS * SIZE), draw.normal(0, 0.3, SIZE * cells), np.zeros(filters), draw.normal(0, 0.3, filters)]
    return np.concatenate([*parts, [np.log((toxic + 1) / (others + 1))]]).astype(np.float32)


def learn(flat: np.ndarray, flat_squares: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.05) -> None:
    """Change the weights by Adagrad steps of 32 texts, given as word codes."""
    weights, squares = _weights(flat), _weights(flat_squares)
    embedding, filters, filter_bias, output, bias = weights

    def step(k: int, gradient: np.ndarray, where=slice(None)) -> None:
        squares[k][where] += gradient**2
        weights[k][where] -= rate * gradient / np.sqrt(squares[k][where])

    # Filter f of width w covers cells first[f], first[f] + FILTERS, ... of the table.
    first = np.concatenate([np.arange(FILTERS) + FILTERS * sum(WIDTHS[:k]) for k in range(len(WIDTHS))])
    reach = np.repeat(WIDTHS, FILTERS)
    for begin in range(0, len(texts), 32):
        chosen, truth = texts[begin : begin + 32], labels[begin : begin + 32]
        used, codes = np.unique(np.concatenate(chosen), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in chosen])])
        near = embedding[used // BUCKETS] + embedding[used % BUCKETS]
        pooled, places = _strongest(filters.T @ near.T, codes, starts)
        active = pooled + filter_bias
        active[~np.isfinite(active)] = 0
        hidden = np.maximum(active, 0)
        off = 1 / (1 + np.exp(-(hidden @ output + bias[0]))) - truth
        back = np.where(active > 0, off[:, None] * output, 0) / len(chosen)
        text, f, offset = np.nonzero((back != 0)[:, :, None] & (reach[:, None] > np.arange(max(WIDTHS))))
        word, cell, pull = codes[places[text, f] + offset], first[f] + offset * FILTERS, back[text, f][:, None]
        word_gradient = _summed(pull * filters[:, cell].T, word, len(used))
        filter_gradient = _summed(pull * near[word], cell, _cells()).T
        step(3, hidden.T @ off / len(chosen))
        step(4, np.array([off.mean()]))
        step(2, back.sum(axis=0))
        step(1, filter_gradient)
        held, place = np.unique(np.concatenate([used // BUCKETS, used % BUCKETS]), return_inverse=True)
        step(0, _summed(np.concatenate([word_gradient] * 2), place, len(held)), held)


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The word codes stored in a batch, and each text's start."""
    words = batch.column("words")
    starts = words.offsets.to_numpy().astype(np.int64)
    codes = words.values.to_numpy()[starts[0] : starts[-1]].astype(np.uint32).astype(np.int64)
    return codes, starts - starts[0]


def _averaged(changes: pa.Table) -> pa.Table:
    """One part's changes of weights and squares, each averaged over the tasks that changed it."""
    weights = squares = touched = 0.0
    for row in sorted(changes.to_pylist(), key=lambda row: row["task"]):
        moved, grown = np.frombuffer(row["change"], np.float32).reshape(2, -1).astype(float)
        weights, squares, touched = weights + moved, squares + grown, touched + (grown > 0)
    mean = (np.stack([weights, squares]) / np.maximum(touched, 1)).astype(np.float32)
    return pa.table({"part": changes["part"][:1].cast(pa.int32()), "change": pa.array([mean.tobytes()], pa.binary())})


def fit_weights(texts: DataFrame, toxic: int, others: int) -> np.ndarray:
    """Weights learned from every row of ``texts`` (``toxic, words``), of which ``toxic`` are toxic and ``others`` are not."""
    flat = first_weights(toxic, others)
    squares = np.full(len(flat), 1e-6, np.float32)
    repeats = min(4, max(1, round(SEEN_TEXTS / ROUNDS / max(toxic + others, 1))))
    for number in range(ROUNDS):

        def changed(batches: Iterator[pa.RecordBatch], flat=flat, squares=squares, number=number) -> Iterator[pa.RecordBatch]:
            own, own_squares, task = flat.copy(), squares.copy(), TaskContext.get().partitionId()
            draw = np.random.default_rng([number, task])
            for batch in batches:
                codes, starts = _texts(batch)
                labels, filled = batch.column("toxic").to_numpy().astype(float), np.flatnonzero(np.diff(starts))
                for _ in range(repeats if len(filled) else 0):
                    order = draw.permutation(filled)
                    learn(own, own_squares, [codes[starts[i] : starts[i + 1]] for i in order], labels[order])
            moved = np.array_split(np.stack([own - flat, own_squares - squares]), PARTS, axis=1)
            if moved[-1][1, -1] > 0:
                rows = [pa.array([task] * PARTS, pa.int32()), pa.array(range(PARTS), pa.int32())]
                yield pa.RecordBatch.from_arrays([*rows, pa.array([m.tobytes() for m in moved], pa.binary())], names=["task", "part", "change"])

        changes = texts.select("toxic", "words").mapInArrow(changed, "task int, part int, change binary")
        # The weights have a fixed size, however many texts there are.
        parts = sorted(changes.groupBy("part").applyInArrow(_averaged, "part int, change binary").collect(), key=lambda row: row.part)
        if parts:
            moved, grown = np.concatenate([np.frombuffer(p.change, np.float32).reshape(2, -1) for p in parts], axis=1)
            flat, squares = flat + moved, squares + grown
    return flat


def function_words(texts: DataFrame) -> np.ndarray:
    """For each language with enough ``texts`` (``lang, words``), the buckets of words that many of its texts and few others have."""
    sizes = texts.where("lang IS NOT NULL").groupBy("lang").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LANGUAGE_TEXTS)
    buckets = F.array_distinct(F.transform("words", lambda word: F.shiftrightunsigned(word, 16)))
    held = texts.select("lang", F.explode(buckets).alias("bucket")).groupBy("lang", "bucket").agg(F.count(F.lit(1)).alias("n"))
    shares = held.join(sizes, "lang").select("bucket", F.struct((F.col("n") / F.col("texts")).alias("share"), "lang").alias("held"))
    # At most one entry per language and bucket; only the language with the largest share can pass.
    ranked = shares.groupBy("bucket").agg(F.sort_array(F.collect_list("held"), False).alias("by"))
    lead = F.col("share") - 2 * F.col("others")
    best = Window.partitionBy("lang").orderBy(lead.desc(), "bucket")
    marked = (
        ranked.select("bucket", F.col("by")[0]["lang"].alias("lang"), F.col("by")[0]["share"].alias("share"),
                      F.coalesce(F.get("by", F.lit(1))["share"], F.lit(0.0)).alias("others"))
        .where(lead > 0)
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= FUNCTION_WORDS)
        .select("lang", "bucket")
        .collect()
    )
    known = sorted({row.lang for row in marked})
    words = np.zeros((len(known), BUCKETS), bool)
    for row in marked:
        words[known.index(row.lang), row.bucket] = True
    return words


def raw_scores(network: Network, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-odds of each text before its language's threshold is taken off."""
    pooled = np.full((len(starts) - 1, len(WIDTHS) * FILTERS), -np.inf, np.float32)
    rows, room, over = row_of(starts), _room(starts), max(WIDTHS) - 1
    for begin in range(0, len(codes), TILE):
        ahead = codes[begin : begin + TILE + over]
        words = network.table.take(ahead // BUCKETS, axis=1) + network.table.take(ahead % BUCKETS, axis=1)
        found = _responses(words, room[begin : begin + TILE + over])[:, :TILE]
        heads = np.flatnonzero(np.diff(rows[begin : begin + TILE], prepend=-1))
        held = rows[begin + heads]
        pooled[held] = np.maximum(pooled[held], np.maximum.reduceat(found, heads, axis=1).T)
    active = pooled + network.filter_bias
    return np.where(np.isfinite(active), np.maximum(active, 0), 0) @ network.output + network.bias


def best_threshold(scores: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The cut between neighbouring scores with the fewest wrong labels, from texts per score; above all scores if none helps."""
    if not len(scores):
        return 0.0
    order = np.argsort(-scores, kind="stable")
    gain = np.concatenate([[0], np.cumsum((toxic - others)[order])])
    best = int(gain.argmax())
    above = scores[order[best - 1]] if best else scores.max() + 1
    below = scores[order[best]] if best < len(order) else scores.min() - 1
    return float((above + below) / 2)


def fit_thresholds(network: Network, texts: DataFrame) -> np.ndarray:
    """The thresholds of each language and of all other texts, from every row of ``texts`` (``toxic, words``)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, starts = _texts(batch)
            steps = np.round(raw_scores(network, codes, starts) / SCORE_STEP).astype(np.int64)
            columns = [pa.array(spoken(network.languages, codes, starts).astype(np.int32)), pa.array(steps), batch.column("toxic")]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "step", "toxic"])

    steps = texts.select("toxic", "words").mapInArrow(scored, "language int, step bigint, toxic int").groupBy("language", "step")
    # One row per language and step of score.
    rows = steps.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).collect()
    language, step, toxic, others = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    found, together = np.unique(step, return_inverse=True)
    common = best_threshold(found * SCORE_STEP, np.bincount(together, toxic, len(found)), np.bincount(together, others, len(found)))
    thresholds = np.full(len(network.languages) + 1, common)
    for k in range(len(network.languages)):
        own = language == k
        # A language with few toxic texts stays near the threshold of all texts.
        weight = toxic[own].sum() / (toxic[own].sum() + 20)
        thresholds[k] = weight * best_threshold(step[own] * SCORE_STEP, toxic[own], others[own]) + (1 - weight) * common
    return thresholds


def coded_texts(texts: DataFrame) -> DataFrame:
    """``texts`` with the codes of their words as ``words`` in place of ``text``, which comes last."""
    kept = texts.drop("text").dtypes
    names = [*(name for name, _ in kept), "words"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            codes, starts = word_codes(batch.column("text"))
            words = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(codes.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], words], names=names)

    return texts.mapInArrow(coded, ", ".join(f"{name} {kind}" for name, kind in [*kept, ("words", "array<int>")]))


def train(documents: DataFrame, labels: DataFrame | None = None) -> Network:
    """Learn from every labelled text of ``documents`` (``doc_id, text`` and, if there, ``lang``).

    Labels are in ``labels`` (``doc_id, toxic``) or, without it, in a column ``toxic`` of ``documents``.
    A fifth of the texts, chosen by id, sets the thresholds; the others train the
    network.  ``lang`` only helps to learn function words.  Texts are coded where
    they lie, and only the codes move: once, to meet their labels and to be spread
    evenly over the tasks that train.
    """
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    toxic_as_int = F.col("toxic").cast("int").alias("toxic")
    aside = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(5)) == 0
    usable = documents.where("text IS NOT NULL")
    if labels is None:
        usable = usable.where("toxic IS NOT NULL")
        tasks = min(MOST_TASKS, usable.count() // TASK_TEXTS + 1)
        spread = coded_texts(usable.select("doc_id", toxic_as_int, lang.alias("lang"), "text")).repartition(tasks)
    else:
        known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", toxic_as_int)
        tasks = min(MOST_TASKS, known.count() // TASK_TEXTS + 1)
        codes = coded_texts(usable.where("doc_id IS NOT NULL").select("doc_id", lang.alias("lang"), "text"))
        # Each task holds few labels.  Neighbouring ids may be alike, so training takes them in another order.
        met = codes.repartition(tasks, "doc_id").join(known.repartition(tasks, "doc_id").hint("shuffle_hash"), "doc_id")
        spread = met.sortWithinPartitions(F.xxhash64("doc_id"))
    texts = reloaded(spread.select("toxic", "lang", aside.alias("aside"), "words"), "coded-texts")
    training = texts.where("NOT aside")
    toxic, others = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    embedding, filters, filter_bias, output, bias = _weights(fit_weights(training, toxic, others))
    network = Network(filters.T @ embedding.T, filter_bias, output, float(bias[0]), function_words(texts), np.zeros(1))
    return network._replace(thresholds=fit_thresholds(network, texts.where("aside")))


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id, text``).

    ``score`` is between 0 and 1, ``predicted`` is 1 from 0.5 on.  Null and
    blank texts get the score of a text without any response.  Repeated rows
    score alike.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            codes, starts = word_codes(batch.column("text"))
            odds = raw_scores(network, codes, starts) - network.thresholds[spoken(network.languages, codes, starts)]
            found = 1 / (1 + np.exp(-odds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")


def held_out() -> F.Column:
    """Whether a document is set aside from learning: the CRC-32 of its id as text is a multiple of five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    network = train(documents.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(documents, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")
