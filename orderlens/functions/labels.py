"""Delivery-experience labels shared by the loyalty and review reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import as_column

# The two segment labels as the reports print them; the late label starts
# with a space, which keeps it first when the labels are sorted.
LATE_LABEL = " Experienced Late Delivery"
ON_TIME_LABEL = "All Deliveries On-Time / Early"


def delivery_segment(delay: Column | str) -> Column:
    """Late if the delay in days is above zero; otherwise, null included, on time."""
    return F.when(as_column(delay) > 0, F.lit(LATE_LABEL)).otherwise(F.lit(ON_TIME_LABEL))
