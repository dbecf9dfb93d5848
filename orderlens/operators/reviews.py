"""Review reports: comment rates, answer times, word frequencies, shared ids.

Inputs are distinct ``order_reviews`` rows; review timestamps are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import div_round, mean, pct, seconds_between

# Leading or trailing white space, in the Unicode sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A word: a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def trimmed_comment(col: str = "review_comment_message") -> F.Column:
    """The comment without surrounding white space; null when nothing remains."""
    t = F.regexp_replace(F.col(col), _EDGE_SPACE, "")
    return F.when(F.length(t) > 0, t)


def review_comment_rate_by_score(reviews: DataFrame) -> DataFrame:
    """Per score: reviews, those with a written comment, and the comments' mean length."""
    c = reviews.select("review_score", trimmed_comment().alias("c"))
    return (
        c.groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("c").alias("with_comment"),
            mean(F.length("c"), 1).alias("avg_comment_chars"),
        )
        .select(
            "review_score",
            "reviews",
            "with_comment",
            pct("with_comment", "reviews", 2).alias("comment_rate_pct"),
            "avg_comment_chars",
        )
        .orderBy(F.asc_nulls_first("review_score"))
    )


def review_answer_time(reviews: DataFrame) -> DataFrame:
    """Mean and largest days from review creation to answer, per score."""
    timed = reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).withColumn("s", seconds_between("review_creation_date", "review_answer_timestamp"))
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        div_round(F.sum("s"), F.count("s") * F.lit(86400), 2).alias("avg_answer_days"),
        div_round(F.max("s"), F.lit(86400), 2).alias("max_answer_days"),
    )


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Word occurrences and reviews containing each word, per review score.

    A review counts once per distinct (id, score, message).  Words are
    counted per (score, word, review) first, so a common word's rows are
    combined map-side before the final shuffle.
    """
    texts = reviews.select("review_id", "review_score", "review_comment_message").distinct()
    words = texts.select(
        "review_id",
        "review_score",
        F.explode(
            F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD_PATTERN), 0), F.lower)
        ).alias("word"),
    )
    per_review = words.groupBy("review_score", "word", "review_id").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_review.groupBy("review_score", "word")
        .agg(F.sum("k").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))
        .orderBy(F.asc_nulls_first("review_score"), F.desc("occurrences"), "word")
    )


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more orders, with their orders, scores and whether texts agree."""
    msg = F.col("review_comment_message")
    per_id = reviews.groupBy("review_id").agg(
        F.array_sort(F.collect_set("order_id")).alias("orders"),
        F.array_sort(F.collect_set("review_score")).alias("scores"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(msg).alias("_texts"),
        F.min(msg).alias("_lo"),
        F.max(msg).alias("_hi"),
    )
    same = (F.col("_texts") == 0) | ((F.col("_texts") == F.col("_rows")) & (F.col("_lo") == F.col("_hi")))
    return (
        per_id.where(F.size("orders") >= 2)
        .select(
            "review_id",
            "orders",
            F.size("orders").cast("bigint").alias("order_count"),
            "scores",
            same.alias("same_text"),
        )
        .orderBy("review_id")
    )
