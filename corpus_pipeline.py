"""Turn a document table into a sharded training mix, one filtering or ordering stage after the other.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows its predecessor
kept and returns a DataFrame; between stages the rows are written as Parquet
and read again.  All stages but the last return the columns of ``docs``, which may
be more than ``doc_id, text, lang, source`` and have any names.  Texts are used
whole, however long.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import benchmark_leaks
from orderlens.llm.language import UNKNOWN, identify_languages, learnable
from orderlens.llm.mixing import mix_sources
from orderlens.llm.near_duplicates import duplicate_groups
from orderlens.llm.sharding import assign_shards
from orderlens.session import reloaded


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer while ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart and stays the same whenever the files are read, and its name.

    Ids can't do this: they may be missing or repeated.  Rows that don't come
    straight from files are stored first.
    """
    key = unused(docs, "row_key")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key)
    try:
        return docs.select("*", place), key
    except AnalysisException:
        return reloaded(docs, "rows").select("*", place), key


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; any text with a letter if no labelled text teaches languages.

    Null and empty texts go.
    """
    if learnable(docs).isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    used = ["doc_id", "text", "lang"]
    # Other columns travel in a struct, where their names can't clash with the operator's.
    others = [F.lit(True).alias("_"), *(c for c in docs.columns if c not in used)]
    identified = identify_languages(docs.select(*used, F.struct(*others).alias("others")), ["text", "lang", "others"])
    return identified.where(F.col("lang_pred") != UNKNOWN).select([c if c in used else f"others.`{c}`" for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; all documents without id or words."""
    keyed, key = with_row_key(docs)
    groups = duplicate_groups(keyed.select("doc_id", "text", F.col(key).alias("row_key")), ["row_key"])
    kept = reloaded(groups.where("kept").select("component", "row_key"), "kept-rows")
    # Rows that repeat the smallest id are one document.
    first = kept.where("component IS NOT NULL").groupBy("component").agg(F.min("row_key").alias(key))
    rows = first.select(key).union(kept.where("component IS NULL").select("row_key"))
    return keyed.join(rows, key, "left_semi").select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    keyed, key = with_row_key(docs)
    texts = keyed.select(F.col(key).alias("doc_id"), "text")
    leaks = benchmark_leaks(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias(key))
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, once or twice."""
    keyed, key = with_row_key(docs)
    mix = mix_sources(keyed.select("doc_id", "text", "source", F.col(key).alias("row_key")), ["row_key"])
    times = unused(docs, "times")
    copies = mix.where("copies > 0").select(F.col("row_key").alias(key), F.col("copies").alias(times))
    return keyed.join(copies, key).select(*docs.columns, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return assign_shards(docs)


STAGES = [
    ("language identification", with_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reloaded(stage(spark, docs, sf_dir), "corpus")
    return docs
