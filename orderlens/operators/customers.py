"""Buyer-level reports: cohorts, RFM scores, person profiles and identity checks.

A person is ``customer_unique_id``; one person may own several customer
records (``customer_id``), possibly in different states.  Per-person lists
(states, spellings) are bounded by the records one person or city has, not
by the data size.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions import calendar_days, money, pct
from orderlens.operators.kpis import line_gross
from orderlens.operators.ranking import bucket_bounds, value_positions
from orderlens.session import reloaded


def _month_index(ts) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_text(index) -> F.Column:
    return F.format_string("%04d-%02d", (index / 12).cast("int"), index % 12 + 1)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons grouped by the month of their first delivered order, and who buys again later."""
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    active = (
        orders.where((F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", _month_index(F.col("order_purchase_timestamp")).alias("m"))
        .join(people, "customer_id")
        .select("customer_unique_id", "m")
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("m").alias("cohort"))
    offsets = active.join(first, "customer_unique_id").select(
        "customer_unique_id", "cohort", (F.col("m") - F.col("cohort")).alias("month_offset")
    )
    counts = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = counts.where(F.col("month_offset") == 0).select("cohort", F.col("active_buyers").alias("cohort_size"))
    return (
        counts.join(sizes, "cohort")
        .select(
            _month_text(F.col("cohort")).alias("cohort_month"),
            F.col("month_offset").cast("int").alias("month_offset"),
            "active_buyers",
            "cohort_size",
            pct("active_buyers", "cohort_size", 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def _score(below_or_above: str, total: str = "total") -> F.Column:
    return (F.lit(1) + F.floor(F.col(below_or_above) * 5 / F.col(total))).cast("int")


def rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each buyer, each scored 1 to 5 by position.

    A score is 1 + floor(5 c / n), where c counts persons with a strictly
    worse value (larger recency, smaller frequency or spend); ties share a
    score.  Positions come from :func:`value_positions`, so no step orders
    all persons in one task.
    """
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    sold = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").cast("date").alias("day")
    )
    per_order = line_gross(items).groupBy("order_id").agg(F.sum("gross").alias("g"))
    rows = sold.join(per_order, "order_id").join(people, "customer_id")
    # The day after the latest purchase, as a scalar subquery evaluated once.
    reference_day = rows.agg(F.date_add(F.max("day"), 1)).scalar()
    per_person = (
        rows.groupBy("customer_unique_id")
        .agg(F.max("day").alias("last_day"), F.count(F.lit(1)).alias("frequency"), F.sum("g").alias("g"))
        .select(
            "customer_unique_id",
            calendar_days("last_day", reference_day).alias("recency_days"),
            "frequency",
            money(F.coalesce("g", F.lit(0))).alias("monetary"),
        )
    )
    # Ranked from the stored table: it is read for the bounds and for each of the three scores.
    per_person = reloaded(per_person, "buyers")
    bounds = bucket_bounds(per_person, ["recency_days", "frequency", "monetary"])
    rec = value_positions(per_person, "recency_days", bounds["recency_days"]).select(
        "recency_days", (F.col("total") - F.col("below") - F.col("equal")).alias("c_r"), F.col("total").alias("n")
    )
    freq = value_positions(per_person, "frequency", bounds["frequency"]).select("frequency", F.col("below").alias("c_f"))
    mon = value_positions(per_person, "monetary", bounds["monetary"]).select("monetary", F.col("below").alias("c_m"))
    scored = per_person.join(rec, "recency_days").join(freq, "frequency").join(mon, "monetary")
    return scored.select(
        "customer_unique_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        _score("c_r", "n").alias("r_score"),
        _score("c_f", "n").alias("f_score"),
        _score("c_m", "n").alias("m_score"),
    ).withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))


def person_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person merging their records: states, orders, purchase span, home state."""
    records = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    per_record = (
        records.join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "customer_id", "left")
        .groupBy("customer_unique_id", "customer_id", "customer_state")
        .agg(
            F.count("order_id").alias("n"),
            F.min("order_purchase_timestamp").alias("first"),
            F.max("order_purchase_timestamp").alias("last"),
        )
    )
    home = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("customer_state").alias("s")))
    return per_record.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_records"),
        F.array_sort(F.collect_set("customer_state")).alias("states"),
        F.sum("n").cast("bigint").alias("orders"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        home["s"].alias("home_state"),
    )


def multi_state_persons(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons whose records lie in two or more states, with records and orders."""
    records = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    spread = (
        records.groupBy("customer_unique_id")
        .agg(
            F.array_sort(F.collect_set("customer_state")).alias("states"),
            F.count_distinct("customer_id").alias("records"),
        )
        .where(F.size("states") >= 2)
    )
    placed = (
        records.join(orders.select("order_id", "customer_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        spread.join(placed, "customer_unique_id", "left")
        .select("customer_unique_id", "states", "records", F.coalesce("orders", F.lit(0)).alias("orders"))
        .orderBy("customer_unique_id")
    )


def city_key_text(city: str | None) -> str | None:
    """Trim, decompose (NFD), drop combining marks and lower-case a city name."""
    if city is None:
        return None
    decomposed = unicodedata.normalize("NFD", city.strip())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


@F.pandas_udf(StringType())
def city_key(cities: pd.Series) -> pd.Series:
    return cities.map(city_key_text)


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """City spellings that differ only in case, accents or surrounding space, per state.

    The key is computed once per distinct spelling, so the Python helper
    runs over the (small) set of spellings, not over every customer row.
    """
    spellings = customers.select("customer_city").distinct().withColumn("city_key", city_key("customer_city"))
    keyed = customers.select("customer_id", "customer_state", "customer_city").join(spellings, "customer_city")
    return (
        keyed.groupBy("customer_state", "city_key")
        .agg(
            F.array_sort(F.collect_set("customer_city")).alias("spellings"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy("customer_state", "city_key")
    )
