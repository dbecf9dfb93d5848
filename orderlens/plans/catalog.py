"""Every report job by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    building_blocks,
    customer_reports,
    delivery_reports,
    exploration,
    graph_reports,
    history_reports,
    kpi_reports,
    load_jobs,
    model_reports,
    quality_reports,
    revenue_reports,
)

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    "clv_by_state": kpi_reports.clv_by_state,
    "monthly_revenue": kpi_reports.monthly_revenue,
    "average_purchase_value": kpi_reports.average_purchase_value,
    "repeat_purchase_rate": kpi_reports.repeat_purchase_rate,
    "loyalty_by_delivery": kpi_reports.loyalty_by_delivery,
    "sales_growth": kpi_reports.sales_growth,
    "top_categories": kpi_reports.top_categories,
    "review_score_by_delivery": kpi_reports.review_score_by_delivery,
    "fulfilment_cycle": kpi_reports.fulfilment_cycle,
    "orders_exploration": exploration.orders_exploration,
    "schema_profile": exploration.schema_profile,
    "null_counts": exploration.null_counts,
    "missing_delivery_by_status": exploration.missing_delivery_by_status,
    "status_value_counts": exploration.status_value_counts,
    "arrival_delay": exploration.arrival_delay,
    "late_delivery_rate": exploration.late_delivery_rate,
    "worst_delay": exploration.worst_delay,
    "preview_rows": exploration.preview_rows,
    "monthly_revenue_by_state": revenue_reports.monthly_revenue_by_state,
    "monthly_revenue_by_category": revenue_reports.monthly_revenue_by_category,
    "revenue_by_english_category": revenue_reports.revenue_by_english_category,
    "top_products": revenue_reports.top_products,
    "rolling_revenue_3m": revenue_reports.rolling_revenue_3m,
    "cumulative_revenue": revenue_reports.cumulative_revenue,
    "category_sales_growth": revenue_reports.category_sales_growth,
    "order_value_bands": revenue_reports.order_value_bands,
    "order_totals": revenue_reports.order_totals,
    "seller_revenue_ranking": revenue_reports.seller_revenue_ranking,
    "order_status_funnel": revenue_reports.order_status_funnel,
    "purchase_weekday_hour": revenue_reports.purchase_weekday_hour,
    "daily_orders_filled": revenue_reports.daily_orders_filled,
    "payment_mix_by_month": revenue_reports.payment_mix_by_month,
    "late_rate_by_month": delivery_reports.late_rate_by_month,
    "late_rate_by_customer_state": delivery_reports.late_rate_by_customer_state,
    "late_rate_by_route": delivery_reports.late_rate_by_route,
    "review_score_by_delay": delivery_reports.review_score_by_delay,
    "delay_review_correlation": delivery_reports.delay_review_correlation,
    "approval_lag_by_month": delivery_reports.approval_lag_by_month,
    "delivery_days_quantiles": delivery_reports.delivery_days_quantiles,
    "seller_dispatch_performance": delivery_reports.seller_dispatch_performance,
    "negative_duration_orders": delivery_reports.negative_duration_orders,
    "order_lifecycle_events": delivery_reports.order_lifecycle_events,
    "cohort_retention": customer_reports.cohort_retention,
    "rfm_scores": customer_reports.rfm_scores,
    "person_profile": customer_reports.person_profile,
    "multi_state_persons": customer_reports.multi_state_persons,
    "city_spelling_variants": customer_reports.city_spelling_variants,
    "review_comment_rate_by_score": customer_reports.review_comment_rate_by_score,
    "review_answer_time": customer_reports.review_answer_time,
    "review_word_counts": customer_reports.review_word_counts,
    "shared_review_ids": customer_reports.shared_review_ids,
    "orphan_order_lines": quality_reports.orphan_order_lines,
    "quarantine_order_lines": quality_reports.quarantine_order_lines,
    "validate_order_timestamps": quality_reports.validate_order_timestamps,
    "payment_reconciliation": quality_reports.payment_reconciliation,
    "price_outliers": quality_reports.price_outliers,
    "category_translation_gaps": quality_reports.category_translation_gaps,
    "table_row_counts": quality_reports.table_row_counts,
    "profile_all_extracts": quality_reports.profile_all_extracts,
    "approx_buyers_by_month": graph_reports.approx_buyers_by_month,
    "approx_top_products": graph_reports.approx_top_products,
    "approx_price_quantiles_by_category": graph_reports.approx_price_quantiles_by_category,
    "product_copurchase_components": graph_reports.product_copurchase_components,
    "product_copurchase_rank": graph_reports.product_copurchase_rank,
    "product_pair_support": graph_reports.product_pair_support,
    "low_review_risk_model": model_reports.low_review_risk_model,
    "review_sentiment_classifier": model_reports.review_sentiment_classifier,
    "delivery_days_regression": model_reports.delivery_days_regression,
    "customer_kmeans_segments": model_reports.customer_kmeans_segments,
    "monthly_revenue_forecast": model_reports.monthly_revenue_forecast,
    "repeat_purchase_propensity": model_reports.repeat_purchase_propensity,
    "incremental_monthly_revenue": history_reports.incremental_monthly_revenue,
    "order_status_history": history_reports.order_status_history,
    "late_rate_restatements": history_reports.late_rate_restatements,
    "extract_differences": history_reports.extract_differences,
    "dashboard_order_lines": history_reports.dashboard_order_lines,
    "frequent_products_sketch": history_reports.frequent_products_sketch,
    "buyers_any_period": history_reports.buyers_any_period,
    "time_to_second_order": history_reports.time_to_second_order,
    "last_visit_before_order": history_reports.last_visit_before_order,
    "revenue_change_points": history_reports.revenue_change_points,
    "bucketed_join_layout": load_jobs.bucketed_join_layout,
    "kpi_refresh": load_jobs.kpi_refresh,
    "project_alias": building_blocks.project_alias,
    "derive_column": building_blocks.derive_column,
    "filter_equals": building_blocks.filter_equals,
    "filter_in": building_blocks.filter_in,
    "filter_not_null": building_blocks.filter_not_null,
    "filter_is_null": building_blocks.filter_is_null,
    "filter_compare": building_blocks.filter_compare,
    "filter_from_month": building_blocks.filter_from_month,
    "filter_conjunction": building_blocks.filter_conjunction,
    "case_label": building_blocks.case_label,
    "join_orders_customers": building_blocks.join_orders_customers,
    "join_orders_items": building_blocks.join_orders_items,
    "join_orders_customers_items": building_blocks.join_orders_customers_items,
    "join_orders_items_products": building_blocks.join_orders_items_products,
    "join_segments_reviews": building_blocks.join_segments_reviews,
    "drop_duplicate_rows": building_blocks.drop_duplicate_rows,
    "group_by_columns": building_blocks.group_by_columns,
    "group_by_month": building_blocks.group_by_month,
    "global_aggregate": building_blocks.global_aggregate,
    "agg_sum": building_blocks.agg_sum,
    "agg_avg": building_blocks.agg_avg,
    "agg_min_max": building_blocks.agg_min_max,
    "count_rows": building_blocks.count_rows,
    "count_distinct": building_blocks.count_distinct,
    "conditional_count": building_blocks.conditional_count,
    "ratio_of_aggregates": building_blocks.ratio_of_aggregates,
    "window_lag": building_blocks.window_lag,
    "sort_ascending": building_blocks.sort_ascending,
    "sort_descending": building_blocks.sort_descending,
    "top_k": building_blocks.top_k,
    "month_key_query": building_blocks.month_key_query,
    "calendar_day_diff": building_blocks.calendar_day_diff,
    "parse_timestamp_query": building_blocks.parse_timestamp_query,
    "elapsed_day_diff": building_blocks.elapsed_day_diff,
    "round_places": building_blocks.round_places,
    "arithmetic": building_blocks.arithmetic,
    "safe_divide": building_blocks.safe_divide,
    "format_percent_query": building_blocks.format_percent_query,
}
