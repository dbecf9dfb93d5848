"""Main text of web pages: a linear-chain conditional random field over their leaf blocks.

Each block is main text or not.  Its score depends on the elements around it
with their class names, and on its length, links and punctuation; a score for
each pair of neighbouring labels keeps articles together.  The weights are
trained on labelled pages (:mod:`orderlens.llm.page_layouts`) and the best labels
of a page are found by Viterbi decoding.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.page_blocks import Block, Element, leaf_blocks
from orderlens.llm.page_layouts import MARK, labelled_page
from orderlens.llm.words import portions

#: Pages of the table whose paragraphs fill the labelled pages, and how many of those are made.
SAMPLED_PAGES, TRAINING_PAGES = 200, 3000
#: Paragraphs for a table that has none.
PLACEHOLDERS = ("A sentence of plain text, which goes on for a while, and then it ends.", "Short text", "One more. And another one, with a comma.")
PASSES, BATCH, STEP, SHRINK = 30, 50, 0.3, 1e-4
#: Different surroundings whose scores a task remembers.
REMEMBERED = 100_000


class Field(NamedTuple):
    """Weights of the random field, each in favour of main text, and ``moves[label before, label]``."""

    weights: dict[str, float]
    moves: np.ndarray


def path_features(path: Sequence[Element]) -> list[str]:
    """What the elements around a block say."""
    found = {f"in {e.tag}" for e in path}
    found.update(f"named {w}" for e in path for w in e.words)
    found.update(f"{a.tag} over {b.tag}" for a, b in zip(path, path[1:]))
    found.add(f"own {path[-1].tag}" if path else "own nothing")
    return sorted(found)


def text_features(block: Block) -> list[str]:
    """What a block's text says, also together with its own element."""
    own = block.path[-1].tag if block.path else "nothing"
    linked = "all" if block.linked > 0.9 else "part" if block.linked > 0.3 else "none"
    size = min(len(block.text).bit_length(), 10)
    ended = block.text[-1] in ".!?…。！？:;\"”»"
    return [f"linked {linked}", f"size {size}", f"ended {ended}", f"{own} size {size}", f"{own} linked {linked}", f"sign {'©' in block.text}"]


def surroundings(blocks: Sequence[Block]) -> list[str]:
    """For each block, whether the page's article element, if there is one, holds it and whether a headline came before."""
    inside = [any(e.tag in ("article", "main") for e in b.path) for b in blocks]
    headed, found = False, []
    marked = any(inside)
    for block, within in zip(blocks, inside):
        headed |= any(e.tag == "h1" for e in block.path)
        found.append(f"headed {headed} article {within if marked else None}")
    return found


def _chances(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text for every block, and expected moves, of pages padded to one length (forward-backward)."""
    pages, most = scores.shape
    emitted = np.stack([np.zeros_like(scores), scores], axis=2)
    live = np.arange(most) < lengths[:, None]
    ahead, behind = np.empty((pages, most, 2)), np.zeros((pages, most, 2))
    ahead[:, 0] = emitted[:, 0]
    for i in range(1, most):
        ahead[:, i] = emitted[:, i] + np.logaddexp.reduce(ahead[:, i - 1, :, None] + moves, axis=1)
    for i in range(most - 2, -1, -1):
        onward = np.logaddexp.reduce(moves + (emitted[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
        behind[:, i] = np.where(live[:, i + 1, None], onward, 0)
    total = np.logaddexp.reduce(ahead[np.arange(pages), lengths - 1], axis=1)
    main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
    pairs = ahead[:, :-1, :, None] + moves + (emitted + behind)[:, 1:, None, :] - total[:, None, None, None]
    return np.where(live, main, 0), np.exp(np.where(live[:, 1:, None, None], pairs, -np.inf)).sum(axis=(0, 1))


def fit(pages: Sequence[Sequence[tuple[Block, bool]]]) -> Field:
    """The field under which the labels of ``pages`` are likeliest, by gradient steps scaled per weight."""
    names: dict[str, int] = {}
    rows, labels = [], []
    for page in pages:
        context = surroundings([b for b, _ in page])
        rows.append(
            [
                np.array([names.setdefault(f, len(names)) for f in (*path_features(b.path), *text_features(b), around)])
                for (b, _), around in zip(page, context)
            ]
        )
        labels.append(np.array([main for _, main in page], np.int64))
    weights, grown = np.zeros(len(names)), np.full(len(names), 1e-6)
    moves, moves_grown = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for chosen in np.array_split(order.permutation(len(pages)), max(1, len(pages) // BATCH)):
            chosen = [i for i in chosen.tolist() if rows[i]]
            lengths = np.array([len(rows[i]) for i in chosen])
            flat = [r for i in chosen for r in rows[i]]
            features, owner = np.concatenate(flat), np.repeat(np.arange(len(flat)), [*map(len, flat)])
            place = (np.repeat(np.arange(len(chosen)), lengths), np.concatenate([np.arange(n) for n in lengths]))
            scores = np.zeros((len(chosen), lengths.max()))
            scores[place] = np.bincount(owner, weights[features], len(flat))
            main, expected = _chances(scores, lengths, moves)
            truth = np.concatenate([labels[i] for i in chosen])
            slope = np.bincount(features, (main[place] - truth)[owner], len(names)) / len(chosen) + SHRINK * weights
            seen = sum(np.bincount(2 * labels[i][:-1] + labels[i][1:], minlength=4) for i in chosen).reshape(2, 2)
            turn = (expected - seen) / len(chosen)
            grown += slope**2
            moves_grown += turn**2
            weights -= STEP * slope / np.sqrt(grown)
            moves -= STEP * turn / np.sqrt(moves_grown)
    return Field(dict(zip(names, weights.tolist())), moves)


def labelled_blocks(html: str) -> list[tuple[Block, bool]]:
    """The blocks of a labelled page and whether each is main text."""
    return [(b._replace(text=b.text.replace(MARK, "") or "-"), MARK in b.text) for b in leaf_blocks(html)]


def train(pages: DataFrame) -> Field:
    """Train on ``TRAINING_PAGES`` labelled pages made from paragraphs of at most ``SAMPLED_PAGES`` rows of ``pages``.

    The driver receives at most ten shortened paragraphs of each sampled row.
    """

    def paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            found = [b.text[:1000] for html in batch.column("html").to_pylist() for b in leaf_blocks(html)[-12:-2]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["paragraph"])

    sample = pages.select("html").where("html IS NOT NULL").orderBy(F.xxhash64("html")).limit(SAMPLED_PAGES)
    texts = sorted(r[0].replace("<", " ").replace("&", " ") for r in sample.mapInArrow(paragraphs, "paragraph string").collect())
    texts = [t for t in texts if t.strip()]
    draw = random.Random(0)
    made = (labelled_page(draw, [*texts, *PLACEHOLDERS]) for _ in range(TRAINING_PAGES))
    return fit([page for page in map(labelled_blocks, made) if page])


class Extractor:
    """Finds main blocks with a trained field, remembering the scores of surroundings it has met."""

    def __init__(self, field: Field):
        self.field = field
        self.known: dict[tuple[Element, ...], float] = {}

    def labels(self, blocks: Sequence[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks taken together (Viterbi)."""
        weights = self.field.weights
        (other_other, other_main), (main_other, main_main) = self.field.moves.tolist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        other, main, back = 0.0, 0.0, []
        for i, (block, around) in enumerate(zip(blocks, surroundings(blocks))):
            score = self.known.get(block.path)
            if score is None:
                score = self.known[block.path] = sum(weights.get(f, 0.0) for f in path_features(block.path))
            score += weights.get(around, 0.0) + sum(weights.get(f, 0.0) for f in text_features(block))
            if i:
                stay, leave = other + other_other, main + main_other
                enter, remain = other + other_main, main + main_main
                back.append((leave > stay, remain >= enter))
                other, main = max(stay, leave), max(enter, remain)
            main += score
        label = main > other
        found = [label]
        for step in reversed(back):
            label = step[label]
            found.append(label)
        return found[::-1][: len(blocks)]

    def text(self, html: str | None) -> str:
        blocks = leaf_blocks(html) if html else []
        return " ".join([b.text for b, main in zip(blocks, self.labels(blocks)) if main])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    The text holds all main blocks whole, in page order, joined by spaces.  It
    is empty for null and empty pages and those without main text.  Text without any
    markup is one block.  Repeated rows and ids are kept; other columns are ignored.
    """
    given = pages.select("page_id", "url", "html")
    field = train(given)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor(field)
        for batch in portions(batches, "html"):
            texts = [extractor.text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kinds = [f"{c} {given.schema[c].dataType.simpleString()}" for c in ("page_id", "url")]
    return given.mapInArrow(extract, ", ".join([*kinds, "text string", "n_chars bigint"]))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
