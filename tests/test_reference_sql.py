"""Every query that ships reference SQL must return exactly what the SQL returns,
on the regular sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest

from tagweave.plans import (catalog_jobs, io_jobs, member_jobs, member_queries, ml_jobs,
                            order_jobs, profile_jobs, refresh_jobs, stream_jobs, web_jobs)
from tagweave.plans.sql import reference_sql

from compare import diff, duck, duck_rows, spark_rows

JOBS = {
    "tag_gender": member_jobs.tag_gender,
    "tag_job": member_jobs.tag_job,
    "tag_marriage": member_jobs.tag_marriage,
    "tag_political": member_jobs.tag_political,
    "tag_nationality": member_jobs.tag_nationality,
    "tag_age_range": member_jobs.tag_age_range,
    "tag_age_prefix": member_jobs.tag_age_prefix,
    "tag_zodiac": member_jobs.tag_zodiac,
    "tag_attribute_match": member_jobs.tag_attribute_match,
    "tag_attribute_range": member_jobs.tag_attribute_range,
    "tag_buy_cycle": order_jobs.tag_buy_cycle,
    "buy_cycle_band_counts": order_jobs.buy_cycle_band_counts,
    "tag_payment_mode": order_jobs.tag_payment_mode,
    "tag_payment_latest": order_jobs.tag_payment_latest,
    "payment_usage": order_jobs.payment_usage,
    "tag_order_value": order_jobs.tag_order_value,
    "tag_discount_depth": order_jobs.tag_discount_depth,
    "tag_return_rate": order_jobs.tag_return_rate,
    "tag_preference": order_jobs.tag_preference,
    "tag_share_vote": order_jobs.tag_share_vote,
    "join_lines_orders": order_jobs.join_lines_orders,
    "rfm_metrics": order_jobs.rfm_metrics,
    "rfm_scores": ml_jobs.rfm_scores,
    "psm_score": order_jobs.psm_score,
    "top_spenders": order_jobs.top_spenders,
    "count_matching": order_jobs.count_matching,
    "scan_typed_source": io_jobs.scan_typed_source,
    "ml_weak_label": ml_jobs.ml_weak_label,
    "tag_last_login": web_jobs.tag_last_login,
    "tag_visit_hours": web_jobs.tag_visit_hours,
    "tag_device": web_jobs.tag_device,
    "tag_dwell_time": web_jobs.tag_dwell_time,
    "tag_event_frequency": web_jobs.tag_event_frequency,
    "tag_items_seen": web_jobs.tag_items_seen,
    "rfe_metrics": web_jobs.rfe_metrics,
    "rfe_scores": ml_jobs.rfe_scores,
    "rfe_total_score": ml_jobs.rfe_total_score,
    "filter_time_range": stream_jobs.filter_time_range,
    "date_normalize": member_queries.date_normalize,
    "catalog_rules": catalog_jobs.catalog_rules,
    "catalog_sources": catalog_jobs.catalog_sources,
    "catalog_leaves": catalog_jobs.catalog_leaves,
    "catalog_paths": catalog_jobs.catalog_paths,
    "catalog_search": catalog_jobs.catalog_search,
    "catalog_details": catalog_jobs.catalog_details,
    "composite_members": catalog_jobs.composite_members,
    "catalog_level_counts": catalog_jobs.catalog_level_counts,
    "profile_index": profile_jobs.profile_index,
    "profile_json": profile_jobs.profile_json,
    "profile_wide": refresh_jobs.profile_wide,
    "profile_merge": profile_jobs.profile_merge,
    "user_portrait": profile_jobs.user_portrait,
    "coverage_counts": profile_jobs.coverage_counts,
    "audience_any": profile_jobs.audience_any,
    "audience_all": profile_jobs.audience_all,
    "audience_composite": profile_jobs.audience_composite,
    "audience_page": profile_jobs.audience_page,
    "audience_sample": profile_jobs.audience_sample,
    "audience_export": profile_jobs.audience_export,
    "mask_pii": member_queries.mask_pii,
    "validate_fields": member_queries.validate_fields,
    "derive_row_key": member_queries.derive_row_key,
    "date_differences": member_queries.date_differences,
    "date_shift": member_queries.date_shift,
    "date_calendar": member_queries.date_calendar,
    "lookup_by_identifier": member_queries.lookup_by_identifier,
    "filter_conditions": member_queries.filter_conditions_members,
    "filter_all_any": member_queries.filter_all_any,
    "filter_presence": member_queries.filter_presence,
    "filter_text": member_queries.filter_text,
    "filter_key_range": io_jobs.filter_key_range,
    "lookup_by_keys": io_jobs.lookup_by_keys,
    "delete_by_key": io_jobs.delete_by_key,
    "export_delimited": io_jobs.export_delimited,
    "load_keyed_cells": io_jobs.load_keyed_cells,
    "bulk_load_log_lines": io_jobs.bulk_load_log_lines,
    "sync_member_upsert": refresh_jobs.sync_member_upsert,
    "import_validated_members": io_jobs.import_validated_members,
    "import_source_tables": io_jobs.import_source_tables,
    "ml_encode_dictionary": ml_jobs.ml_encode_dictionary,
    "ml_index_labels": ml_jobs.ml_index_labels,
    "ml_index_vector": ml_jobs.ml_index_vector,
    "ml_normalize": ml_jobs.ml_normalize,
    "ml_minmax_scale": ml_jobs.ml_minmax_scale,
    "ml_accuracy": ml_jobs.ml_accuracy,
    "ml_auc": ml_jobs.ml_auc,
    "audience_search": profile_jobs.audience_search,
    "tag_favourite_category": order_jobs.tag_favourite_category,
    "tag_favourite_product": order_jobs.tag_favourite_product,
    "product_interest": web_jobs.product_interest,
    "warehouse_bulk_load": io_jobs.warehouse_bulk_load,
    "tag_return_rate_bands": order_jobs.tag_return_rate_bands,
    "tag_purchase_login_frequency": web_jobs.tag_purchase_login_frequency,
    "wide_profile_refresh": refresh_jobs.wide_profile_refresh,
    "tag_history": refresh_jobs.tag_history,
    "item_profile": profile_jobs.item_profile,
    "product_recommendations": order_jobs.product_recommendations,
    "order_attribution": web_jobs.order_attribution,
    "live_profile": stream_jobs.live_profile,
}
SQL = reference_sql()
CHECKED = sorted(set(SQL) & set(JOBS))


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS), sorted(set(SQL) - set(JOBS))


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), SQL[name])
    assert Counter(got) == Counter(want), diff(got, want)
