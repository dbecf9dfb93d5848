"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Tokenizer A is a byte-level BPE of the ``tokenizers`` library, tokenizer B a
``sentencepiece`` model with byte fallback, and both read the text after one
space.  The character offsets of A and the spans of B give coarse cuts.  Where
a token ends inside a character, which both report only as a whole, the lengths
of the tokens' decoded bytes refine the cut.  Places where tokens of both end
cut a text into groups, and all tokens of a group are linked.

Neither tokenizer joins a word to the space behind it, so texts are cut there
and each distinct piece is encoded and aligned once.  Links are counted over the
corpus in documents.  The links found in most documents are few; their counts
are broadcast, and only rarer links are joined by a shuffle, so a link that every
document holds never gathers in one task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import portions, runs
from orderlens.session import reloaded

#: Between a visible character and a space that something follows; tokens of neither vocabulary reach across.
CUT = re.compile(r"(?<=[!-~\w])(?= [\s\S])")
#: Characters of distinct pieces that a task remembers between portions of text.
REMEMBERED = 4 << 20
#: Pieces encoded at once.
TOGETHER = 20_000
#: Most links whose counts are broadcast.  They are those in more than 1/BROADCAST_LINKS of all (document, link) pairs.
BROADCAST_LINKS = 250_000
#: A link is its A id times this plus its B id.
PAIR = 1 << 32


def byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Visible Latin-1 characters stand for their own byte; the other bytes, in
    order, are written as the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from coarse spans and the sizes of the decoded tokens.

    ``begins`` and ``ends`` are byte offsets of whole characters.  A token's end
    is certain if the next token begins there or later.  Between two certain ends,
    tokens share characters, and their own sizes are added up.
    """
    certain = np.append(begins[1:] >= ends[:-1], True) & (ends > begins)
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    from_certain = total - np.where(last >= 0, total[last], 0) + np.where(last >= 0, ends[last], 0)
    return np.where(certain, ends, from_certain)


class Aligner:
    """Aligned tokens of texts, each distinct piece between cuts worked out once."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        symbols = byte_symbols()
        names = [self.a.id_to_token(i) or "" for i in range(max(self.a.get_vocab().values()) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = [bytes(symbols[c] for c in n) if all(c in symbols for c in n) else n.encode() for n in names]
        self.b_bytes = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)], np.int64) for t in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        # Tokens of A, of B, groups, links and bytes of each piece; -1 bytes if its tokens do not spell it.
        self.numbers = np.empty((0, 5), np.int64)
        self.ends, self.end_starts = np.empty(0, np.int64), np.zeros(1, np.int64)
        self.links, self.times, self.starts = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def encode(self, pieces: list[str]) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...], np.ndarray]:
        """Ids, owning piece and end of all tokens of A, the same of B, and which pieces both spell.

        Ends are bytes from the start of the first piece.
        """
        raw = [p.encode() for p in pieces]
        sizes = np.array([*map(len, raw)], np.int64)
        bases = np.cumsum(sizes) - sizes
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        characters = np.array([*map(len, pieces)], np.int64)

        found = self.a.encode_batch(pieces, add_special_tokens=False)
        per_piece = np.fromiter((len(e.ids) for e in found), np.int64, len(found))
        a_owner = np.repeat(np.arange(len(pieces)), per_piece)
        a_ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64, len(a_owner))
        offsets = chain.from_iterable(chain.from_iterable(e.offsets for e in found))
        spans = np.fromiter(offsets, np.int64, 2 * len(a_owner)).reshape(-1, 2)
        spans = at[spans + (np.cumsum(characters) - characters)[a_owner][:, None]]
        a_ends = token_ends(spans[:, 0], spans[:, 1], self.a_sizes[a_ids])

        # The model puts the first space before the text itself.
        protos = [e.pieces for e in self.b.encode([p[1:] for p in pieces], return_type="proto", num_threads=1)]
        b_owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, protos), np.int64, len(protos)))
        tokens = chain.from_iterable((t.id, t.begin, t.end) for e in protos for t in e)
        b_ids, begins, ends = np.fromiter(tokens, np.int64, 3 * len(b_owner)).reshape(-1, 3).T
        first = np.append(True, b_owner[1:] != b_owner[:-1])[: len(b_owner)]
        begins = np.where(first, 0, begins + 1)
        ends = np.where(first & (ends == 0), 1, np.where(ends + 1 > begins, ends + 1, begins))
        b_ends = token_ends(begins + bases[b_owner], ends + bases[b_owner], self.b_sizes[b_ids])

        spelled = np.ones(len(pieces), bool)
        for ids, owner, table in ((a_ids, a_owner, self.a_bytes), (b_ids, b_owner, self.b_bytes)):
            if b"".join([table[i] for i in ids.tolist()]) != b"".join(raw):
                starts = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
                listed = ids.tolist()
                spelled &= [b"".join([table[i] for i in listed[s:e]]) == r for s, e, r in zip(starts, starts[1:], raw)]
        return (a_ids, a_owner, a_ends), (b_ids, b_owner, b_ends), spelled

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, each of which begins with a space."""
        a, b, spelled = self.encode(pieces)
        numbers = np.stack([*(np.bincount(side[1], minlength=len(pieces)) for side in (a, b))], axis=1)
        (a_ids, a_owner, a_ends), (b_ids, b_owner, b_ends) = (tuple(x[spelled[s[1]]] for x in s) for s in (a, b))
        sizes = np.array([len(p.encode()) for p in pieces], np.int64)
        bases = np.cumsum(sizes) - sizes

        common, last_a, _ = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        owner = a_owner[last_a]
        in_a, in_b = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        many_a, many_b = np.bincount(in_a, minlength=len(common)), np.bincount(in_b, minlength=len(common))

        # All tokens in the order in which they are written: group by group, first those of A.
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        side = np.concatenate([2 * in_a, 2 * in_b + 1])[order]
        closing = np.append(side[1:] != side[:-1], True)[: len(side)]
        marks = np.where(closing, np.where(side % 2 == 0, "|", ";"), ",").tolist()
        written = [f"{i}{m}" for i, m in zip(np.concatenate([a_ids, b_ids])[order].tolist(), marks)]
        bounds = np.searchsorted(np.concatenate([a_owner, b_owner])[order], np.arange(len(pieces) + 1)).tolist()
        self.groups.extend("".join(written[s:e])[:-1] for s, e in zip(bounds, bounds[1:]))

        # Equal tokens of a group count together, so a long group does not list all its pairs.
        (keys_a, times_a), (keys_b, times_b) = (
            np.unique(group * PAIR + ids, return_counts=True) for group, ids in ((in_a, a_ids), (in_b, b_ids))
        )
        partners = np.bincount(keys_b // PAIR, minlength=len(common))
        firsts = np.cumsum(partners) - partners
        group = keys_a // PAIR
        from_b = runs(firsts[group], partners[group])
        links = np.repeat(keys_a % PAIR, partners[group]) * PAIR + keys_b[from_b] % PAIR
        times = np.repeat(times_a, partners[group]) * times_b[from_b]
        per_piece = np.bincount(np.repeat(owner[group], partners[group]), minlength=len(pieces))

        groups = np.bincount(owner, minlength=len(pieces))
        n_links = np.bincount(owner, many_a * many_b, len(pieces)).astype(np.int64)
        columns = [numbers, groups[:, None], n_links[:, None], np.where(spelled, sizes, -1)[:, None]]
        self.numbers = np.concatenate([self.numbers, np.concatenate(columns, axis=1)])
        self.ends = np.concatenate([self.ends, common - bases[owner]])
        self.end_starts = np.concatenate([self.end_starts, self.end_starts[-1] + np.cumsum(groups)])
        self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(per_piece)])

    def pieces(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Each text as places of its pieces; none for a null or empty text and one that tokens do not spell."""
        if self.characters > REMEMBERED:
            self.forget()
        fresh: list[str] = []
        found = []
        for text in texts:
            cut = CUT.split(" " + text) if text else []
            for piece in cut:
                if piece not in self.places:
                    self.places[piece] = len(self.places)
                    self.characters += len(piece)
                    fresh.append(piece)
            found.append(np.array([self.places[piece] for piece in cut], np.int64))
        for begin in range(0, len(fresh), TOGETHER):
            self.learn(fresh[begin : begin + TOGETHER])
        return [p if (self.numbers[p, 4] >= 0).all() else p[:0] for p in found]


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """The aligner of this worker process, whose tasks share what it remembers."""
    return Aligner(byte_vocabulary, piece_model)


def token_groups(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``doc_id, groups, ends`` for every row of ``documents`` (``doc_id, text``).

    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3`` and ``ends`` the byte
    offset at which each group ends, counted from a space before the text.  Both
    are empty for null and empty texts and for those that the tokens of A or B do not
    spell exactly, as when a model replaces characters.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in portions(batches):
            groups, ends = [], []
            for held in aligner.pieces(batch.column("text").to_pylist()):
                before = np.cumsum(aligner.numbers[held, 4]) - aligner.numbers[held, 4]
                sizes = aligner.numbers[held, 2]
                groups.append(";".join([aligner.groups[p] for p in held.tolist()]))
                ends.append(aligner.ends[runs(aligner.end_starts[held], sizes)] + np.repeat(before, sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(groups, pa.string()), pa.array(ends, pa.list_(pa.int64()))],
                names=["doc_id", "groups", "ends"],
            )

    given = documents.select("doc_id", "text")
    return given.mapInArrow(write, f"doc_id {given.schema['doc_id'].dataType.simpleString()}, groups string, ends array<bigint>")


def _linked(byte_vocabulary: str, piece_model: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_vocabulary, piece_model)
        for batch in portions(batches):
            totals, digests, links, times = [], [], [], []
            for held in aligner.pieces(batch.column("text").to_pylist()):
                totals.append(aligner.numbers[held, :4].sum(axis=0))
                groups = ";".join([aligner.groups[p] for p in held.tolist()])
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                places = runs(aligner.starts[held], aligner.starts[held + 1] - aligner.starts[held])
                order = places[np.argsort(aligner.links[places])]
                distinct, first = np.unique(aligner.links[order], return_index=True)
                links.append(distinct)
                times.append(np.add.reduceat(aligner.times[order], first) if len(first) else first)
            columns = np.array(totals, np.int64).reshape(-1, 4).T
            starts = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *map(pa.array, columns),
                    pa.array(digests),
                    pa.ListArray.from_arrays(starts, pa.array(np.concatenate(links))),
                    pa.ListArray.from_arrays(starts, pa.array(np.concatenate(times).astype(np.int64))),
                ],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"],
            )

    return work


def link_texts(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per row of ``documents``: its counts of tokens, groups and links, and its distinct links with how often each occurs.

    Stored, with a ``row_key`` that tells rows apart even if ids repeat or are missing.
    """
    given = documents.select("doc_id", "text")
    schema = (
        f"doc_id {given.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, links array<bigint>, times array<bigint>"
    )
    linked = given.mapInArrow(_linked(byte_vocabulary, piece_model), schema)
    return reloaded(linked.select(F.monotonically_increasing_id().alias("row_key"), "*"), "token-links")


def link_counts(linked: DataFrame) -> DataFrame:
    """``link, a_id, b_id, documents, best``: documents that hold each link, and whether no link of its A id is in more.

    A translation table between the vocabularies: the best links of an id are its usual counterparts.
    """
    counts = reloaded(
        linked.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("documents")), "link-counts"
    )
    named = counts.select("link", F.expr(f"link div {PAIR}").alias("a_id"), (F.col("link") % PAIR).alias("b_id"), "documents")
    # One row per entry of A's vocabulary at most.
    highest = named.groupBy("a_id").agg(F.max("documents").alias("highest"))
    return named.join(F.broadcast(highest), "a_id").select(
        "link", "a_id", "b_id", "documents", (F.col("documents") == F.col("highest")).alias("best")
    )


def align_tokenizers(documents: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of both tokenizers correspond in every row of ``documents`` (``doc_id, text``).

    Gives ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the links that are
    among the most common of their A id; ``count_sum``, the document counts of
    all links added up; and ``groups_sha256``, the hash of :func:`token_groups`' text.
    Texts without groups there have zeros and an empty hash.  Repeated rows count
    as documents of their own, rows without id too.  Other columns are ignored.
    """
    linked = link_texts(documents, byte_vocabulary, piece_model)
    counts = reloaded(link_counts(linked).select("link", "documents", "best"), "link-counts")
    pairs = counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).scalar()
    common = F.col("documents") > pairs / F.lit(float(BROADCAST_LINKS))
    frequent, rare = F.broadcast(counts.where(common)), counts.where(~common)

    held = linked.select("row_key", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    found = [held.join(frequent, "link"), held.join(frequent.select("link"), "link", "left_anti").join(rare, "link")]
    sums = [
        part.groupBy("row_key").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
        for part in found
    ]
    totals = sums[0].unionByName(sums[1]).groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.join(totals, "row_key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_alignment(spark, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
