"""Token ids of a corpus in compact binary files: patched frame-of-reference blocks.

Ids are cut into blocks of ``BLOCK``.  A block stores its smallest id and the
differences from it, each in the same number of bits, chosen so that a set
percentile of the differences fits.  The few larger ones keep their low bits in
place and their remaining high bits in an exception list.  A table of block starts
lets a reader decode any block without the ones before it.

A file is one byte string, held in a column of a Parquet table so that any
store Spark can write to will do.  Files follow one another in ascending
document id.  Layout, little-endian: ``PFR1``, the numbers of ids, documents
and blocks as 64-bit integers; each document's id and its token count as 64-bit
integers; each block's start in the data as a 64-bit integer; the data.  A block
is its minimum (32 bits), width (8 bits) and exception count (16 bits), the
packed differences, the exceptions' places (16 bits each) and their high bits
(32 bits each).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import portions, runs, split_words
from orderlens.session import fresh_folder

BLOCK = 1024
#: Share of a block's differences that must fit the packed width.
PERCENTILE = 0.95
END_ID = 1
MAGIC = b"PFR1"
#: Distinct words whose ids a task remembers between portions of text.
REMEMBERED = 1_000_000
#: Most files whose starts (16 bytes each) are broadcast to readers; more are joined by a shuffle.
BROADCAST_FILES = 500_000


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` (unsigned 32-bit) and where each starts."""
    parts, starts, at = [], [], 0
    for begin in range(0, len(ids), BLOCK):
        block = ids[begin : begin + BLOCK]
        least = block.min()
        rest = block - least
        fits = np.partition(rest, int(PERCENTILE * (len(rest) - 1)))[int(PERCENTILE * (len(rest) - 1))]
        width = int(fits).bit_length()
        places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
        bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        part = b"".join(
            (
                int(least).to_bytes(4, "little"),
                width.to_bytes(1, "little"),
                len(places).to_bytes(2, "little"),
                np.packbits(bits, bitorder="little").tobytes(),
                places.astype("<u2").tobytes(),
                (rest[places] >> np.uint32(width)).astype("<u4").tobytes() if len(places) else b"",
            )
        )
        starts.append(at)
        parts.append(part)
        at += len(part)
    return b"".join(parts), np.array(starts, np.int64)


def unpack_block(data: bytes, at: int, size: int) -> np.ndarray:
    """The ``size`` ids of the block that starts at ``at``."""
    least, width = int.from_bytes(data[at : at + 4], "little"), data[at + 4]
    patched = int.from_bytes(data[at + 5 : at + 7], "little")
    at, packed = at + 7, (size * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, packed, at), count=size * width, bitorder="little")
    wide = np.zeros((size, 32), np.uint8)
    wide[:, :width] = bits.reshape(size, width)
    ids = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)
    places = np.frombuffer(data, "<u2", patched, at + packed)
    if patched:
        ids[places] |= np.frombuffer(data, "<u4", patched, at + packed + 2 * patched) << np.uint32(width)
    return ids + np.uint32(least)


def write_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the documents' token ids, in the order given."""
    data, starts = pack(ids)
    head = np.array([len(ids), len(doc_ids), len(starts)], "<i8")
    tables = (x.astype("<i8").tobytes() for x in (head, doc_ids, counts, starts))
    return b"".join([MAGIC, *tables, data])


def read_file(file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, token counts and token ids of a file."""
    if file[:4] != MAGIC:
        raise ValueError("not a token file")
    ids, documents, blocks = np.frombuffer(file, "<i8", 3, 4).tolist()
    doc_ids = np.frombuffer(file, "<i8", documents, 28)
    counts = np.frombuffer(file, "<i8", documents, 28 + 8 * documents)
    starts = np.frombuffer(file, "<i8", blocks, 28 + 16 * documents).tolist()
    base = 28 + 16 * documents + 8 * blocks
    parts = [unpack_block(file, base + at, min(BLOCK, ids - i * BLOCK)) for i, at in enumerate(starts)]
    return doc_ids, counts, np.concatenate(parts) if parts else np.empty(0, np.uint32)


class WordEncoder:
    """Token ids of words, each distinct word encoded once.

    Valid for vocabularies that split texts at white space and drop it, in
    which a text's ids are those of its words in a row.
    """

    def __init__(self, vocabulary_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.words = pa.array([], pa.string())
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        fresh = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = np.concatenate([self.ids, fresh])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``END_ID``, and the number of each text's ids."""
        words = split_words(texts)
        if len(self.words) > REMEMBERED:
            self.words, self.ids, self.starts = self.words.slice(0, 0), self.ids[:0], self.starts[:1]
        vocabulary = words.vocabulary
        places = pc.index_in(vocabulary, value_set=self.words)
        new, known = places.is_null().to_numpy(zero_copy_only=False), places.fill_null(0).to_numpy().astype(np.int64)
        known[new] = len(self.words) + np.arange(new.sum())
        if new.any():
            self._learn(vocabulary.filter(pa.array(new)))
        begins, sizes = self.starts[:-1][known][words.codes], np.diff(self.starts)[known][words.codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.starts]
        closing = ends[1:] + np.arange(len(ends) - 1)
        out = np.full(int(ends[-1]) + len(closing), END_ID, np.uint32)
        inner = np.ones(len(out), bool)
        inner[closing] = False
        out[inner] = self.ids[runs(begins, sizes)]
        return out, np.diff(ends) + 1


@lru_cache(maxsize=1)
def _encoder(vocabulary_file: str) -> WordEncoder:
    """The encoder of this worker process, whose tasks share what it remembers."""
    return WordEncoder(vocabulary_file)


def _writer(vocabulary_file: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary_file)
        for batch in portions(batches):
            ids, counts = encoder.encode(batch.column("text"))
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(ids)]), pa.array([write_file(doc_ids, counts, ids)], pa.binary())], names=["n_ids", "file"]
            )

    return write


def write_token_files(documents: DataFrame, vocabulary_file: str, folder: str) -> None:
    """Encode every row of ``documents`` (``doc_id, text``) and write the files to the table at ``folder``.

    Documents go in ascending id; null texts are empty and hold only the end
    id.  Rows without id are left out, as files name documents by id.  Repeated
    rows follow one another.  Other columns are ignored.

    Files have a ``number`` that grows in their order: the task's place times 2^33, plus the file's place in the task.
    """
    ordered = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_writer(vocabulary_file), "n_ids bigint, file binary")
    files.select(F.monotonically_increasing_id().alias("number"), "*").write.parquet(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, file in zip(batch.column("first").to_pylist(), batch.column("file")):
            doc_ids, counts, ids = read_file(file.as_py())
            starts = np.cumsum(counts) - counts
            raw = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(memoryview(raw)[4 * s : 4 * (s + n)]) for s, n in zip(starts.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids), pa.array(starts + first), pa.array(counts), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files at ``folder``.

    ``start`` counts the ids of all documents before it.  The checksum is over
    the decoded ids as little-endian 32-bit integers.
    """
    files = spark.read.parquet(folder)
    sizes = files.select("number", "n_ids", F.shiftright("number", 33).alias("task"))
    # One row per writing task; then running totals within each task.
    tasks = sizes.groupBy("task").agg(F.sum("n_ids").alias("ids"))
    ahead = tasks.select("task", (F.sum("ids").over(Window.orderBy("task")) - F.col("ids")).alias("ahead"))
    inside = F.sum("n_ids").over(Window.partitionBy("task").orderBy("number")) - F.col("n_ids")
    offsets = sizes.withColumn("inside", inside).join(ahead, "task").select("number", (F.col("ahead") + F.col("inside")).alias("first"))
    if files.count() <= BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return files.join(offsets, "number").select("first", "file").mapInArrow(
        _read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written for them."""
    folder = fresh_folder(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, folder)
    return read_token_files(spark, folder)
