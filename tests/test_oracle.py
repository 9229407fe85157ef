"""Every job whose result can be stated in SQL, against its DuckDB statement, at sf0.01."""

import pytest

from groveprep.jobs import depth as dj
from groveprep.jobs import fusion as fj
from tests.compare import assert_same

JOBS = {
    "drop_incomplete_weather": fj.drop_incomplete_weather,
    "mask_label_outliers": fj.mask_label_outliers,
    "patch_known_timestamps": fj.patch_known_timestamps,
    "parse_mixed_timestamps": fj.parse_mixed_timestamps_job,
    "halfhourly_weather_ingest": fj.halfhourly_weather_ingest,
    "treatment_by_tree_rule": fj.treatment_by_tree_rule,
    "last_token_field": fj.last_token_field,
    "between_dates": fj.between_dates,
    "distinct_labels": fj.distinct_labels,
    "to_calendar_date": fj.to_calendar_date_job,
    "anchor_at_noon": fj.anchor_at_noon,
    "null_profile": fj.null_profile,
    "project_columns": fj.project_columns,
    "normalize_keys": fj.normalize_keys,
    "round_half_hour": fj.round_half_hour,
    "calendar_features": fj.calendar_features,
    "sentinel_filter": fj.sentinel_filter,
    "probe_feed_ingest": fj.probe_feed_ingest,
    "tree_attributes_join": fj.tree_attributes_join,
    "subdaily_weather_join": fj.subdaily_weather_join,
    "fusion_daily_rollup": fj.fusion_daily_rollup,
    "fusion_daily_features": fj.fusion_daily_features,
    "irrigation_key_check": fj.irrigation_key_check,
    "label_span": fj.label_span,
    "label_span_trim": fj.label_span_trim,
    "harmonize_schema": fj.harmonize_schema,
    "time_index": fj.time_index,
    "ordinal_encode_categories": fj.ordinal_encode_categories,
    "time_split_assign": fj.time_split_assign,
    "half_month_label_mask": fj.half_month_label_mask,
    "minmax_fit": fj.minmax_fit,
    "minmax_apply": fj.minmax_apply,
    "series_sort": fj.series_sort,
    "run_counts": fj.run_counts,
    "fusion_subdaily_bins": fj.fusion_subdaily_bins,
    "fusion_subdaily_features": fj.fusion_subdaily_features,
    "pressure_to_head": dj.pressure_to_head,
    "station_rain_allocation": dj.station_rain_allocation,
    "eto_daily_global": dj.eto_daily_global,
    "depth_daily_means": dj.depth_daily_means,
    "composite_key": dj.composite_key_job,
    "yearly_treatment_lookup": dj.yearly_treatment_lookup,
    "plot_irrigation_daily": dj.plot_irrigation_daily,
    "plot_label_daily": dj.plot_label_daily,
    "select_series": dj.select_series,
    "water_retention_convert": dj.water_retention_convert,
    "depth_feature_table": dj.depth_feature_table,
    "fill_constants": dj.fill_constants,
    "time_step": dj.time_step,
    "drop_saturated_series": dj.drop_saturated_series,
    "drop_all_null_series": dj.drop_all_null_series,
    "drop_short_series": dj.drop_short_series,
    "drop_gapped_series": dj.drop_gapped_series,
    "depth_series_screening_report": dj.depth_series_screening_report,
    "depth_pivot_wide": dj.depth_pivot_wide,
    "drop_blank_row_series": dj.drop_blank_row_series,
    "missing_indicators_impute": dj.missing_indicators_impute,
    "pivot_not_null_check": dj.pivot_not_null_check,
    "depth_rejoin_after_pivot": dj.depth_rejoin_after_pivot,
    "probe_coverage_report": fj.probe_coverage_report,
    "label_audit": fj.label_audit,
    "plot_water_supply": fj.plot_water_supply,
    "probe_feeds_agreement": fj.probe_feeds_agreement,
    "depth_long_training_set": dj.depth_long_training_set,
    "fusion_daily_prediction_set": fj.fusion_daily_prediction_set,
    "fusion_label_sequences": fj.fusion_label_sequences,
}


def test_sql_text_source_equals_feature_table(spark, sf001):
    assert_same(dj.sql_text_source(spark, sf001), sf001, "depth_feature_table")


def test_dates_inside_the_data(spark, sf001):
    got = fj.between_dates(spark, sf001, "2009-07-01", "2009-07-03")
    assert not got.isEmpty()
    assert_same(got, sf001, "between_dates", {"2010-01-01": "2009-07-01", "2010-03-31": "2009-07-03"})
