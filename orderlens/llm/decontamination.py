"""Benchmark items inside documents, found by latent semantic retrieval.

Documents are cut into overlapping passages and described by the TF-IDF
weights of their words.  A distributed randomised SVD finds the directions in
which passages differ most; projected on them, a passage and a paraphrase of it
lie close together.  Each benchmark item is compared by cosine with every
passage.  Copies need no such likeness: wherever a text has a few of an item's
words in a row, the words around them are a candidate too, so no verbatim copy
is missed, however short or ordinary its words.  A candidate is confirmed on the
words themselves: the longest common subsequence must cover most of the item,
and the item's answer, taken as its last words, must occur in the passage,
mostly in order.

The benchmark is the query set.  It is worked through in blocks of bounded size,
so it may be of any length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import MIX, hashes, mix, portions, row_of, runs, split_words
from orderlens.session import reloaded

#: Words hash into this many columns of the passage matrix.
COLUMNS = 1 << 15
RANK = 48
#: Random directions tried for them.
TRIED = 64
#: Words from one passage start to the next.
STEP = 16
#: Passage lengths in steps; an item is compared with the shortest passages that can hold it.
SPANS = (2, 4, 8)
#: Cosine from which a passage counts as a candidate for an item.
NEAR = 0.55
#: Words found in a larger share of the texts say nothing about a passage.
COMMON = 0.1
#: This many words of an item in a row make a candidate; a shorter item counts as a whole.
RUN = 3
#: Runs that more items of the benchmark share are phrases, and used only for items without a rarer run.
SHARED = 10
#: Share of an item's words that must occur in order in the document.
IN_ORDER = 0.7
#: The answer of an item is this share of its words, at its end.
ANSWER = 0.2
#: Benchmark items compared at once.
ITEMS = 2000
#: Words whose places in the latent space are held at once, unless one text alone is longer.
WORDS = 200_000
PARTS = "part bigint, values array<float>"


class Space(NamedTuple):
    """``projection[column]`` is a word's place in the latent space, its inverse document frequency included.

    A last row of zeros stands for no word.
    """

    projection: np.ndarray


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every word, lower-cased and without punctuation at its ends, and each text's start."""
    words = split_words(pc.utf8_lower(texts))
    plain = hashes(pc.utf8_trim(words.vocabulary, ".,;:!?\"'()[]|*#$%&"))
    return (mix(plain) >> np.uint64(32)).astype(np.uint32)[words.codes], words.starts


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        found, starts = word_hashes(batch.column("text"))
        offsets = pa.py_buffer((starts * 4).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(found)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], names=["doc_id", "words"])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with the word hashes of all their texts and each text's start among them."""
    for batch in portions(batches, "words", WORDS * 4):
        column = batch.column("words")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        found = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(np.uint32)
        yield batch, found, (offsets - offsets[0]).astype(np.int64) // 4


def _columns(found: np.ndarray) -> np.ndarray:
    return (found % COLUMNS).astype(np.int64)


def _steps(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each step of ``STEP`` words begins among all words, and the text it belongs to."""
    counts = np.diff(starts)
    steps = -(-counts // STEP)
    owners = np.repeat(np.arange(len(counts)), steps)
    inside = np.arange(len(owners)) - np.repeat(np.cumsum(steps) - steps, steps)
    return starts[owners] + inside * STEP, owners


def _step_sums(table: np.ndarray, columns: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The rows of ``table`` summed over the words of each step; its last row stands for no word."""
    sizes = np.diff(heads, append=len(columns))
    total = np.zeros((len(heads), table.shape[1]), table.dtype)
    for offset in range(STEP):
        places = np.minimum(heads + offset, len(columns) - 1)
        total += table[np.where(offset < sizes, columns[places], len(table) - 1)]
    return total


def _with_no_word(table: np.ndarray) -> np.ndarray:
    return np.vstack([table, np.zeros_like(table[:1])])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold a word of each column, summed over this task; the last number counts the texts."""
    seen = np.zeros(COLUMNS + 1)
    for batch, found, starts in _decoded(batches):
        pairs = row_of(starts) * COLUMNS + _columns(found)
        pairs.sort()
        fresh = np.diff(pairs, prepend=-1) > 0
        seen[:-1] += np.bincount(pairs[fresh] % COLUMNS, minlength=COLUMNS)
        seen[-1] += batch.num_rows
    yield _as_parts(seen)


def _as_parts(values: np.ndarray, length: int = 4096) -> pa.RecordBatch:
    """A flat array as rows of numbered pieces, so that tasks' arrays add up piece by piece."""
    held = [values[i : i + length] for i in range(0, len(values), length)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(held)), pa.int64()), pa.array(held, pa.list_(pa.float32()))], names=["part", "values"]
    )


def _added(parts: DataFrame, size: int) -> np.ndarray:
    """The sum over tasks of arrays given as numbered pieces; ``size`` is fixed by the settings above."""

    def add(key, table):
        column = table.column("values").combine_chunks()
        total = column.flatten().to_numpy().reshape(len(column), -1).sum(axis=0, dtype=np.float64)
        return pa.table({"part": [key[0].as_py()], "values": pa.array([total], pa.list_(pa.float64()))})

    rows = parts.groupBy("part").applyInArrow(add, "part bigint, values array<double>").toArrow().sort_by("part")
    return rows.column("values").combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(size)


def _projected(encoded: Iterator[pa.RecordBatch], table: np.ndarray, idf: np.ndarray) -> Iterator[tuple]:
    """Rows of ``A table`` for the passages ``A`` of a task, scaled to unit length in ``A``, with their columns and sizes."""
    for _, found, starts in _decoded(encoded):
        if len(found):
            columns = _columns(found)
            heads, _ = _steps(starts)
            norms = np.maximum(np.add.reduceat(idf[columns] ** 2, heads), 1e-9)[:, None]
            yield _step_sums(table, columns, heads), norms, columns, np.diff(heads, append=len(columns))


def _range_finder(idf: np.ndarray):
    """For passages ``A`` of a task, ``A' (A G)`` with a fixed random ``G``: one power step of the randomised SVD."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.random.default_rng(7).standard_normal((COLUMNS, TRIED)).astype(np.float32)
        total = np.zeros((TRIED, COLUMNS), np.float32)
        for passages, norms, columns, sizes in _projected(batches, _with_no_word(start * idf[:, None]), idf):
            for k, along in enumerate((passages / norms).T.astype(np.float64, order="C")):
                total[k] += np.bincount(columns, np.repeat(along, sizes), COLUMNS)
        total *= idf
        yield _as_parts(total.ravel(), 4096 * 3)

    return multiply


def _small_factor(idf: np.ndarray, basis: np.ndarray):
    """``(A Q)' (A Q)`` for passages ``A`` of a task and the basis ``Q`` that the range finder gave."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TRIED, TRIED))
        for passages, norms, *_ in _projected(batches, _with_no_word((basis * idf[:, None]).astype(np.float32)), idf):
            scaled = (passages / np.sqrt(norms)).astype(np.float64)
            total += scaled.T @ scaled
        yield _as_parts(total.ravel())

    return multiply


def fit_space(encoded: DataFrame) -> Space:
    """The latent space of all passages of ``encoded`` (``words``, the word hashes of each text).

    A randomised SVD: one pass finds a basis of the range, a second one its
    ``RANK`` leading singular directions.  Only sums over tasks reach the driver:
    ``COLUMNS`` document frequencies and a ``COLUMNS`` by ``TRIED`` matrix.
    """
    counted = _added(encoded.mapInArrow(_document_frequencies, PARTS), COLUMNS + 1)
    idf = np.maximum(np.log((counted[-1] + 1) / (counted[:-1] + 1) * COMMON), 0).astype(np.float32) + np.float32(1e-3)
    spread = _added(encoded.mapInArrow(_range_finder(idf), PARTS), COLUMNS * TRIED).reshape(TRIED, COLUMNS)
    basis, _ = np.linalg.qr(spread.T)
    small = _added(encoded.mapInArrow(_small_factor(idf, basis), PARTS), TRIED * TRIED).reshape(TRIED, TRIED)
    basis = basis @ np.linalg.eigh(small)[1][:, ::-1][:, :RANK]
    return Space(_with_no_word((basis * idf[:, None]).astype(np.float32)))


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences.

    One bit per word of ``item`` and one big-integer step per word of ``text``.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if match := places.get(word, 0):
            both = row & match
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _place(space: Space, items: list[np.ndarray]) -> np.ndarray:
    """Unit vectors of the items in the latent space."""
    places = np.stack([space.projection[_columns(item)].sum(axis=0) for item in items])
    return places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)


def overlap(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of the item's words that the passage has in order; 0 if it lacks too much of the answer."""
    share = common_subsequence(item, passage) / len(item)
    answer = item[-max(1, round(ANSWER * len(item))) :]
    return share if common_subsequence(answer, passage) * 2 >= len(answer) else 0.0


def _word_runs(found: np.ndarray, longest: int = RUN) -> Iterator[np.ndarray]:
    """Hashes of the runs of 1, 2, ... ``longest`` words that begin at each word, as far as ``found`` reaches."""
    rolled = np.zeros(len(found), np.uint64)
    for i in range(min(longest, len(found))):
        rolled = mix(rolled[: len(found) - i] * MIX + found[i:].astype(np.uint64) + np.uint64(1))
        yield rolled


class Runs(NamedTuple):
    """Runs of one length: sorted ``keys``, each with an ``item`` and the run's ``place`` in it."""

    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _longest_runs(item: np.ndarray) -> np.ndarray:
    return list(_word_runs(item))[-1]


def _item_runs(items: list[np.ndarray], holders: list[list[int]]) -> dict[int, Runs]:
    """By length, the runs by which each item is recognised; every item has at least one.

    ``holders`` says how many items of the benchmark have each run of an item.
    """
    rows: dict[int, list[tuple[int, int, int]]] = {}
    for i, (item, held) in enumerate(zip(items, holders)):
        most = max(SHARED, min(held))
        found = _longest_runs(item).tolist()
        rows.setdefault(min(RUN, len(item)), []).extend((run, i, k) for k, (run, n) in enumerate(zip(found, held)) if n <= most)
    return {
        length: Runs(np.array([r[0] for r in held], np.uint64), *np.array([r[1:] for r in held], np.int64).T)
        for length, held in ((length, sorted(held)) for length, held in rows.items())
    }


def _copies(words: np.ndarray, starts: np.ndarray, known: dict[int, Runs]) -> np.ndarray:
    """Distinct ``text, item, begin``: where an item would begin whose run a text has."""
    found, ends = [np.empty((0, 3), np.int64)], np.repeat(starts[1:], np.diff(starts))
    for length, hashed in enumerate(_word_runs(words), 1):
        if length not in known:
            continue
        keys, item, place = known[length]
        # Most words begin no run of an item; a small table of the keys' last bits tells so at once.
        marked = np.zeros(1 << 20, bool)
        marked[keys & np.uint64(len(marked) - 1)] = True
        at = np.flatnonzero(marked[hashed & np.uint64(len(marked) - 1)])
        at = at[at + length <= ends[at]]
        first, last = (np.searchsorted(keys, hashed[at], side) for side in ("left", "right"))
        held = runs(first, last - first)
        begin = np.repeat(at, last - first)
        owner = np.searchsorted(starts, begin, "right") - 1
        found.append(np.stack([owner, item[held], begin - place[held]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def with_holders(items: DataFrame) -> DataFrame:
    """Add ``holders`` to ``items`` (``item_id, text``): for each run of an item's words, how many items have it."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, starts = word_hashes(batch.column("text"))
            found = [_longest_runs(words[a:b]).view(np.int64) if b > a else words[:0].astype(np.int64) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["item_id", "text", "runs"])

    rows = items.mapInArrow(listed, "item_id bigint, text string, runs array<bigint>")
    placed = rows.select("item_id", "text", F.posexplode("runs").alias("place", "run"))
    counts = placed.groupBy("run").agg(F.count_distinct("item_id", "text").alias("n"))
    each = F.sort_array(F.collect_list(F.struct("place", "n")))["n"].alias("holders")
    return placed.join(counts, "run").groupBy("item_id", "text").agg(each)


def _searcher(space: Space, items: list[tuple[int, np.ndarray]], holders: list[list[int]]):
    """Search every passage for a block of items, given by id and word hashes."""
    spans = np.array([next((s for s in SPANS if s * STEP >= len(item)), SPANS[-1]) for _, item in items])
    vectors, known = _place(space, [item for _, item in items]), [Counter(item.tolist()) for _, item in items]
    item_runs = _item_runs([item for _, item in items], holders)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, starts in _decoded(batches):
            found: list[tuple] = []

            def confirm(owner: int, i: int, begin: int, end: int) -> None:
                """Report item ``i`` if the words from ``begin`` to ``end``, with its length on either side, hold it."""
                wanted = items[i][1]
                passage = words[max(starts[owner], begin - len(wanted)) : min(starts[owner + 1], end + len(wanted))]
                # Words that are missing altogether can't be there in order.
                present = known[i].keys() & set(passage.tolist())
                if sum(known[i][word] for word in present) < len(wanted) * IN_ORDER:
                    return
                if (share := overlap(wanted, passage)) >= IN_ORDER:
                    found.append((batch.column("doc_id")[owner].as_py(), items[i][0], share))

            for owner, i, begin in _copies(words, starts, item_runs).tolist():
                confirm(owner, i, begin, begin + len(items[i][1]))
            heads, owners = _steps(starts)
            sums = _step_sums(space.projection, _columns(words), heads)
            for span in SPANS:
                # Twice as long: add the passage that follows in the same text.
                half = span // 2
                follows = np.flatnonzero(owners[half:] == owners[:-half])
                sums[follows] += sums[follows + half]
                asked = np.flatnonzero(spans == span)
                units = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
                near, item = np.nonzero(units @ vectors[asked].T >= NEAR)
                for head, owner, i in zip(heads[near].tolist(), owners[near].tolist(), asked[item].tolist()):
                    confirm(owner, i, head, head + span * STEP)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "overlap"],
            )

    return search


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, overlap``: which documents hold which benchmark items.

    ``documents`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    ``overlap`` is the share of the item's words found in order.  Null and
    blank texts hold nothing and are held by nothing; rows of ``documents``
    without id are not reported.  Repeated rows give one result.  An empty
    table on either side gives an empty result.  Other columns are ignored.
    """
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    encoded = reloaded(texts.mapInArrow(_encode, "doc_id bigint, words binary"), "passages")
    asked = reloaded(with_holders(benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()), "benchmark-items")
    blocks = max(1, -(-asked.count() // ITEMS))
    space = fit_space(encoded)
    results = []
    for block in range(blocks):
        # Blocks hold about ITEMS items each, whatever the benchmark's length.
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        words, starts = word_hashes(pa.array([r.text for r in rows], pa.string()))
        items = [(r.item_id, words[a:b]) for r, a, b in zip(rows, starts[:-1], starts[1:]) if b > a]
        if items:
            search = _searcher(space, items, [r.holders for r in rows])
            results.append(encoded.mapInArrow(search, "doc_id bigint, item_id bigint, overlap double"))
    if not results:
        return texts.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, overlap double")
    every = results[0]
    for more in results[1:]:
        every = every.union(more)
    return every.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def leaked_benchmark_items(spark, sf_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    return benchmark_leaks(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
