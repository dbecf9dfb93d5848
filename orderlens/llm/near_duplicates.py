"""Near-duplicate groups by an inverted join over MinHash signature coordinates.

Documents are compared by their sets of five-word shingles.  Each distinct set
gets a signature: for each of ``COORDINATES`` hash orders, the smallest hash in
the set.  Two sets agree in a coordinate with a probability equal to their
Jaccard similarity, so linked sets agree in at least ``MATCHES`` coordinates
(a pair at exactly 0.75 falls short about once in two billion).

Every set is posted under each of its coordinate values.  As a linked pair
shares at least ``MATCHES`` lists, each set may skip its ``MATCHES - 1`` longest
lists and the pair still meets in one of the others.  Lists with one member,
and sets with too few live lists, drop out early.

Large groups are never listed pair by pair.  Each list first compares its
members with one pivot, the member with the fewest words of its own.  Only
members that end up in another component than the pivot are then compared
with the rest, and only where two upper bounds on the overlap leave room for a
link: the shingles each set shares with anyone, and the difference of the sets'
parity bitmaps.  Long lists are cut into squares of members by members, so that
these comparisons spread over many tasks.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.words import mix, portions, row_of, shingles, split_words
from orderlens.operators.components import connected_components
from orderlens.session import reloaded

WIDTH = 5
COORDINATES = 32
MATCHES = 8
#: Sets are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
_ORDERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_TILE = 8192
#: Length of a set's parity bitmap, in 64-bit words.
_BITMAP = 16
#: Members of a list that one task compares with as many others.
_SIDE = 2048


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row of ``values``, the smallest value under each hash order; rows must not be empty."""
    owners = row_of(starts)
    found = np.full((len(starts) - 1, COORDINATES), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(values), _TILE):
        rows = owners[begin : begin + _TILE]
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        lowest = np.minimum.reduceat(values[begin : begin + _TILE, None] * _ORDERS, heads, axis=0)
        found[rows[heads]] = np.minimum(found[rows[heads]], lowest)
    return found


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _set_hashes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One hash per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])[starts]
    return pa.array(np.diff(sums).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        values, starts = shingles(split_words(pc.ascii_lower(batch.column("text"))), WIDTH)
        marks = signatures(values, starts)
        marks[np.diff(starts) == 0] = 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(starts)),
                _set_hashes(values, starts),
                _lists(marks.ravel(), np.arange(len(marks) + 1) * COORDINATES),
                *batch.columns[2:],
            ],
            names=["doc_id", "n_shingles", "set_hash", "signature", *batch.schema.names[2:]],
        )


def parity_bitmaps(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per row, the parity of the number of values that hash to each bit.

    Bits in which two rows differ never outnumber the values only one of them has.
    """
    bits = _BITMAP * 64
    rows = len(starts) - 1
    places = row_of(starts) * bits + (mix(values) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(places, minlength=rows * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(rows, bits), axis=1).view(np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        values, starts = shingles(split_words(pc.ascii_lower(batch.column("text"))), WIDTH)
        bitmaps = parity_bitmaps(values, starts).ravel()
        yield pa.RecordBatch.from_arrays(
            [_set_hashes(values, starts), _lists(values, starts), _lists(bitmaps, np.arange(len(starts)) * _BITMAP)],
            names=["id", "shingles", "bitmap"],
        )


def _live_lists(sets: DataFrame) -> DataFrame:
    """``id, n, lists``: the lists each set is posted in, shortest first, without the longest ``MATCHES - 1``."""
    posted = sets.select("id", "n", F.posexplode("signature")).select("id", "n", F.xxhash64("pos", "col").alias("list"))
    shared = posted.groupBy("list").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    lengths = F.sort_array(F.collect_list(F.struct("length", "list")))
    live = posted.join(shared, "list").groupBy("id", "n").agg(lengths.alias("live"))
    enough = live.where(F.size("live") >= MATCHES)
    return enough.select(
        "id", "n", F.col("live.list").alias("live"), F.slice("live.list", 1, F.size("live") - (MATCHES - 1)).alias("lists")
    )


def _with_shared(sets: DataFrame) -> DataFrame:
    """Add ``shared``, how many of a set's shingles any other set has; drop sets where that rules out a link."""
    items = sets.select("id", F.explode("shingles").alias("shingle"))
    common = items.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = items.join(common, "shingle").groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
    return sets.join(shared, "id").where(F.col("shared") * 100 >= F.col("n") * PERCENT)


def _could_link(a: str, b: str) -> F.Column:
    """Whether two upper bounds on the overlap of two sets leave room for a link."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = F.aggregate(
        F.zip_with(f"{a}.bitmap", f"{b}.bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    most = F.least(f"{a}.shared", f"{b}.shared")
    return (most * (100 + PERCENT) >= total * PERCENT) & ((total - differing) * (100 + PERCENT) >= total * 2 * PERCENT)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that agree in enough coordinates and whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("live").alias("live_a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("live").alias("live_b"), F.col("shingles").alias("set_b"))
    matched = pairs.join(one, "a").join(two, "b").where(F.size(F.array_intersect("live_a", "live_b")) >= MATCHES)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return matched.where(both * (100 + PERCENT) >= (F.size("set_a") + F.size("set_b")) * PERCENT).select("a", "b")


def _pivot_pairs(posted: DataFrame) -> DataFrame:
    """Each list's members with its pivot."""
    fewest_own = F.max(F.struct((F.col("shared") / F.col("n")).alias("common"), "id", "n", "shared", "bitmap"))
    pivots = posted.groupBy("list").agg(fewest_own.alias("p")).select("list", "p.id", "p.n", "p.shared", "p.bitmap")
    x, y = posted.alias("x"), pivots.alias("y")
    met = x.join(y, (F.col("x.list") == F.col("y.list")) & (F.col("x.id") != F.col("y.id")) & _could_link("x", "y"))
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _squares(still: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of each list outside its main component, and all its members, dealt to squares.

    ``row`` and ``column`` name the square.  Each of the first meets each of
    the second in exactly one square of about ``_SIDE`` by ``_SIDE`` members.
    """
    lengths = still.groupBy("list").agg(
        F.ceil(F.count_if(F.col("component") != F.col("main")) / _SIDE).alias("rows"),
        F.ceil(F.count(F.lit(1)) / _SIDE).alias("columns"),
    )
    sized = still.join(lengths, "list")
    place = F.xxhash64("id")
    outside = sized.where("component <> main").withColumn("row", F.pmod(place, "rows"))
    members = sized.withColumn("column", F.pmod(place, "columns"))
    return (
        outside.withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1))),
        members.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))),
    )


def _open_pairs(posted: DataFrame) -> DataFrame:
    """Pairs of one list that lie in different components, each listed in the first list they share."""
    main = posted.groupBy("list").agg(
        F.max(F.struct((F.col("shared") / F.col("n")).alias("common"), "id", "component"))["component"].alias("main"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    still = posted.join(main.where("low <> high").select("list", "main"), "list")
    outside, members = _squares(still)
    x, y = outside.alias("x"), members.alias("y")
    met = x.join(
        y,
        (F.col("x.list") == F.col("y.list"))
        & (F.col("x.row") == F.col("y.row"))
        & (F.col("x.column") == F.col("y.column"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & _could_link("x", "y")
        & (F.array_intersect("x.lists", "y.lists")[0] == F.col("x.list")),
    )
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _in_component(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """``rows`` with the component of column ``node`` as column ``name``; a node without links is its own component."""
    found = groups.select(F.col("node").alias(node), F.col("component").alias("_component"))
    return rows.join(found, node, "left").withColumn(name, F.coalesce("_component", node)).drop("_component")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Words are compared with A-Z lower-cased.  A text with fewer than five
    words is one shingle; null texts and texts without words have none, are
    linked with nothing and are kept.  ``component_id`` is the smallest id that
    links lead to; ``kept`` marks the row with that id.  Repeated rows all
    appear in the result.  A row without id gets a null component and is kept.
    Other columns are ignored.
    """
    return duplicate_groups(documents).drop("component")


def duplicate_groups(documents: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The columns of ``near_duplicates``, ``component`` and the columns named in ``carried``.

    ``component`` tells linked texts from others even where they share an id;
    it is null for rows without id and for texts without words.
    """
    given = StructType.fromDDL("doc_id bigint, n_shingles bigint, set_hash bigint, signature array<bigint>")
    sketched = reloaded(
        documents.select("doc_id", "text", *carried).mapInArrow(
            _sketch, StructType(given.fields + documents.select(*carried).schema.fields)
        ),
        "sketches",
    )
    named = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = reloaded(
        named.groupBy(F.col("set_hash").alias("id"), F.col("n_shingles").alias("n")).agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        ),
        "sets",
    )
    live = reloaded(_live_lists(sets), "lists")
    held = sets.join(live, "id", "left_semi").select("doc_id")
    texts = documents.select("doc_id", "text").join(held, "doc_id", "left_semi")
    full = texts.mapInArrow(_sets, "id bigint, shingles array<bigint>, bitmap array<bigint>").dropDuplicates(["id"])
    near = reloaded(_with_shared(reloaded(live.join(full, "id"), "full-sets")), "near-sets")

    posted = near.select("id", "n", "shared", "bitmap", "lists", F.explode("lists").alias("list"))
    links = reloaded(_confirmed(_pivot_pairs(posted), near), "links")
    groups = reloaded(connected_components(links), "groups")
    placed = _in_component(near, groups, "id", "component").select(
        "id", "n", "shared", "bitmap", "lists", F.explode("lists").alias("list"), "component"
    )
    more = reloaded(_confirmed(_open_pairs(reloaded(placed, "placed")), near), "more-links")
    # Components found so far are single nodes for the links between them.
    between = _in_component(_in_component(more, groups, "a", "x"), groups, "b", "y").select("x", "y")
    joined = reloaded(connected_components(between), "joined-groups")
    first = _in_component(sets.select("id", "doc_id"), groups, "id", "part")
    grouped = reloaded(
        _in_component(first, joined, "part", "component").select(F.col("id").alias("set_hash"), "doc_id", "component"), "grouped"
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.drop("doc_id").join(smallest, "component")
    rows = sketched.drop("signature").join(found, "set_hash", "left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    smallest_id = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select(
        "doc_id",
        "n_shingles",
        smallest_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == smallest_id, F.lit(True)).alias("kept"),
        F.when(linked, F.col("component")).alias("component"),
        *carried,
    )


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
