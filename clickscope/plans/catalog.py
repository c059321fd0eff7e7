"""Every job of the library by name, for the command line and the test suite."""

from __future__ import annotations

from clickscope.plans import audience, features, history, ingest, model, reports, rows, scoring, stored, streams, tags

JOBS = {
    "ctr_by_group": reports.ctr_by_group,
    "ctr_by_pair": reports.ctr_by_pair,
    "daily_ctr_by_ad": reports.daily_ctr_by_ad,
    "size_frequency": reports.size_frequency,
    "size_summary": reports.size_summary,
    "histogram": reports.histogram,
    "box_summary": reports.box_summary,
    "mode_frequency": reports.mode_frequency,
    "entity_drilldown": reports.entity_drilldown,
    "group_nunique_all": reports.group_nunique_all,
    "dependencies": reports.dependencies,
    "dependency_violations": reports.dependency_violations,
    "size_rate_corr": reports.size_rate_corr,
    "chi2_contingency": reports.chi2_contingency,
    "hourly_by_label": reports.hourly_by_label,
    "hour_segment_pivot": reports.hour_segment_pivot,
    "column_profile": reports.column_profile,
    "class_balance": reports.class_balance,
    "null_by_label": reports.null_by_label,
    "value_counts": reports.value_counts,
    "id_overlap": reports.id_overlap,
    "daily_row_counts": reports.daily_row_counts,
    "duplicate_deliveries": reports.duplicate_deliveries,
    "distinct_values": reports.distinct_values,
    "approx_distinct_counts": reports.approx_distinct_counts,
    "approx_group_size_quantiles": reports.approx_group_size_quantiles,
    "unseen_in_labelled": reports.unseen_in_labelled,
    "time_parts": rows.time_parts,
    "period_rollover": rows.period_rollover,
    "clean_version": rows.clean_version,
    "clean_brand": rows.clean_brand,
    "clean_model": rows.clean_model,
    "clean_device_columns": rows.clean_device_columns,
    "rare_to_null": rows.rare_to_null,
    "fill_sentinel": rows.fill_sentinel,
    "flags_to_int": rows.flags_to_int,
    "narrow_int16": rows.narrow_int16,
    "device_cleaning_audit": rows.device_cleaning_audit,
    "cross_features": features.cross_features,
    "cross_cardinality": features.cross_cardinality,
    "count_encode_gated": features.count_encode_gated,
    "label_encode": features.label_encode,
    "encoding_dictionary": features.encoding_dictionary,
    "count_encode": features.count_encode,
    "count_encode_pair": features.count_encode_pair,
    "nunique_two_way": features.nunique_two_way,
    "user_key_nunique": features.user_key_nunique,
    "historical_rate": history.historical_rate,
    "historical_rate_exclude": history.historical_rate_exclude,
    "historical_rate_table": history.historical_rate_table,
    "daily_rate_upsert": history.daily_rate_upsert,
    "token_vocabulary": tags.token_vocabulary,
    "token_counts": tags.token_counts,
    "token_chi2": tags.token_chi2,
    "token_select_percentile": tags.token_select_percentile,
    "tag_token_ctr": tags.tag_token_ctr,
    "ensemble_from_runs": scoring.ensemble_from_runs,
    "logloss_from_runs": scoring.logloss_from_runs,
    "test_score_summary": scoring.test_score_summary,
    "score_coverage": scoring.score_coverage,
    "stratified_folds": scoring.stratified_folds,
    "ingest_logs": ingest.ingest_logs,
    "dedupe_impressions": ingest.dedupe_impressions,
    "stream_dedupe_impressions": streams.stream_dedupe_impressions,
    "stream_ctr_by_ad": streams.stream_ctr_by_ad,
    "stream_historical_rate": streams.stream_historical_rate,
    "build_feature_table": model.build_feature_table,
    "assemble_features": model.assemble_features,
    "train_fold_models": model.train_fold_models,
    "train_score_submission": model.train_score_submission,
    "tag_drift": tags.tag_drift,
    "tag_vectors": tags.tag_vectors,
    "ctr_by_brand": reports.ctr_by_brand,
    "fold_label_balance": scoring.fold_label_balance,
    "ctr_by_hour_and_ad": reports.ctr_by_hour_and_ad,
    "ctr_by_os_version": reports.ctr_by_os_version,
    "score_calibration": scoring.score_calibration,
    "user_history": features.user_history,
    "blend_submission": scoring.blend_submission,
    "feature_importance": model.feature_importance,
    "score_with_stored_models": stored.score_with_stored_models,
    "backtest_by_day": stored.backtest_by_day,
    "minimal_dependencies": audience.minimal_dependencies,
    "campaign_reach": audience.campaign_reach,
    "returning_users": audience.returning_users,
    "user_sessions": audience.user_sessions,
}
