"""Secrets in texts, told apart from examples by how widely they are owned.

Patterns find assignments of passwords and tokens, access keys and long
hexadecimal strings.  Further candidates, such as long mixed strings, are only
credible if they belong to somebody: every candidate's hash is counted over the
whole corpus by distinct repositories and distinct owners.  Copies of one text
count once, so a live credential stays one when its document is copied.  What
stands in different texts of several repositories and owners is an example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import reloaded

#: An example stands in at least so many repositories, if they belong to two owners or more, or to a single one.
EXAMPLE_REPOSITORIES, ONE_OWNERS_REPOSITORIES = 3, 50
#: Kinds in reporting order: pattern, group that holds the value, least length of the value.
BASE_KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Candidates that count only if their ownership makes them look live.
OWNED_KINDS = {
    "bearer": (r"(?:gh[pousr]_|xox[abprs]-|sk_live_|eyJ)[A-Za-z0-9_.-]{16,}", 0, 16),
    "mixed": (r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9a-z]*[A-Z])(?=[0-9A-Z]*[a-z])[A-Za-z0-9]{32,}", 0, 32),
}
KINDS = {**BASE_KINDS, **OWNED_KINDS}
_SPANS = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"


def _spans(kind: str) -> Column:
    """Matches of one kind in ``text``, by place in code points.

    The text between matches and the matches themselves alternate, so the
    lengths before a match add up to its start.
    """
    pattern, group, least = KINDS[kind]
    text, rank = F.col("text"), list(KINDS).index(kind)
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["whole"])
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            piece["value"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(
        F.filter(pieces, lambda p: p["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        add,
        lambda state: F.filter(state["spans"], lambda s: F.length(s["value"]) >= least),
    )
    return F.when(text.rlike(pattern), found).otherwise(none)


def ownership(candidates: DataFrame) -> DataFrame:
    """``secret, repositories, owners, live`` of each distinct ``secret``.

    ``candidates`` has ``secret, text_hash, repository, owner``.  Copies of a text
    count for the first of their owners and repositories.  Counts are taken owner by
    owner, so a secret copied everywhere is summed up before it meets itself.
    """
    home = F.min(F.struct("owner", "repository")).alias("home")
    held = candidates.groupBy("secret", "text_hash").agg(home).select("secret", "home.*").distinct()
    by_owner = held.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    counted = by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    enough = F.when(F.col("owners") > 1, EXAMPLE_REPOSITORIES).otherwise(ONE_OWNERS_REPOSITORIES)
    return counted.withColumn("live", F.col("repositories") < enough)


def find_secrets(documents: DataFrame, repository: str, owner: str) -> DataFrame:
    """``doc_id, findings`` for every row of ``documents`` (``doc_id, text`` and the two named columns).

    A finding has ``start, end, kind, repositories, owners, live``, with places
    in code points and the end exclusive, ordered by place.  Candidates of
    ``OWNED_KINDS`` are findings only if they are live and do not overlap one of
    ``BASE_KINDS``.  Values are compared by SHA-256 hash and are not returned.
    Null and blank texts have no findings.  A null owner or repository counts
    as one of its own.  Repeated rows each appear.  Other columns are ignored.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.xxhash64("text").alias("text_hash"),
        F.array_sort(F.concat(*[_spans(kind) for kind in KINDS])).alias("spans"),
    )
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))

    def apart(span: Column) -> Column:
        return ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    found = F.filter("spans", lambda s: (s["rank"] < len(BASE_KINDS)) | apart(s))
    hashed = F.transform(
        found,
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"),
                           s["kind"].alias("kind"), F.sha2(s["value"], 256).alias("secret")),
    )
    scanned = reloaded(rows.withColumn("spans", hashed), "secret-candidates")

    single = scanned.where(F.size("spans") > 0).select(
        "row", "text_hash", "repository", "owner", F.explode("spans").alias("s")
    )
    counted = ownership(single.select("s.secret", "text_hash", "repository", "owner"))
    judged = single.select("row", "s.*").join(counted, "secret")
    shown = judged.where((F.col("rank") < len(BASE_KINDS)) | F.col("live"))
    finding = F.struct("start", "rank", "end", "kind", "repositories", "owners", "live")
    listed = shown.groupBy("row").agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    empty = F.array().cast(listed.schema["findings"].dataType)
    return scanned.join(listed, "row", "left").select("doc_id", F.coalesce("findings", empty).alias("findings"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets in every document; each document is a repository of its source."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(documents, "doc_id", "source")
    base = F.filter("findings", lambda s: s["rank"] < len(BASE_KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[number(kind) for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda s: s["live"])).cast("long").alias("n_live"),
    )
