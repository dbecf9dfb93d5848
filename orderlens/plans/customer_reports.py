"""Buyer and review jobs over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import customers as cust
from orderlens.operators import reviews as rev
from orderlens.plans import loaders as load
from orderlens.sources.tables import parse_timestamps

REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cust.cohort_retention(
        load.orders(spark, folder, ("customer_id", "order_status", "order_purchase_timestamp"),
                    F.col("order_status") == "delivered"),
        load.customers(spark, folder, ("customer_unique_id",)),
    )


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return cust.rfm_scores(
        load.orders(spark, folder, ("customer_id", "order_status", "order_purchase_timestamp"),
                    F.col("order_status") == "delivered"),
        load.customers(spark, folder, ("customer_unique_id",)),
        load.items(spark, folder),
    )


def person_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cust.person_profile(
        load.customers(spark, folder, ("customer_unique_id", "customer_state")),
        load.orders(spark, folder, ("customer_id", "order_purchase_timestamp")),
    )


def multi_state_persons(spark: SparkSession, folder: str) -> DataFrame:
    return cust.multi_state_persons(
        load.customers(spark, folder, ("customer_unique_id", "customer_state")),
        load.orders(spark, folder, ("customer_id",)),
    )


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return cust.city_spelling_variants(load.customers(spark, folder, ("customer_state", "customer_city")))


def review_comment_rate_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return rev.review_comment_rate_by_score(load.reviews(spark, folder, ("review_score", "review_comment_message")))


def review_answer_time(spark: SparkSession, folder: str) -> DataFrame:
    reviews = load.reviews(spark, folder, ("review_score",) + REVIEW_TIMES)
    return rev.review_answer_time(parse_timestamps(reviews, REVIEW_TIMES))


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rev.review_word_counts(load.reviews(spark, folder, ("review_score", "review_comment_message")))


def shared_review_ids(spark: SparkSession, folder: str) -> DataFrame:
    return rev.shared_review_ids(
        load.reviews(spark, folder, ("review_score", "review_comment_message"))
    )
