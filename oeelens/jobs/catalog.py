"""Every batch job of the library by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from oeelens.jobs import dimensions, history, kpis, landing, rows, runs, trends, validation

BATCH_JOBS = {
    "week_over_week_oee": trends.week_over_week_oee,
    "tester_device_oee": trends.tester_device_oee,
    "performance_spread_by_device": trends.performance_spread_by_device,
    "platform_site_oee": dimensions.platform_site_oee,
    "orphan_tester_rows": dimensions.orphan_tester_rows,
    "unknown_device_rows": dimensions.unknown_device_rows,
    "duplicate_fact_rows": history.duplicate_fact_rows,
    "late_arrivals": history.late_arrivals,
    "kpi_totals_balance": kpis.kpi_totals_balance,
    "performance_drift_weeks": trends.performance_drift_weeks,
    "oee_full_run": runs.oee_full_run,
    "dataset_status_report": validation.dataset_status_report,
    "landing_rows_typed": landing.landing_rows_typed,
    "landing_incremental_load": landing.landing_incremental_load,
    "fact_restatement_merge": runs.fact_restatement_merge,
    "current_device_targets": history.current_device_targets,
    "kpi_history_write": runs.kpi_history_write,
    "quarantine_rows": runs.quarantine_rows,
    "landing_file_audit": landing.landing_file_audit,
    "kpi_eligible_rows": rows.kpi_eligible_rows,
    "tester_aggregates": kpis.tester_aggregates,
    "device_aggregates": kpis.device_aggregates,
    "kpi_percentages": kpis.kpi_percentages,
    "oee_band": kpis.oee_band,
    "tester_oee_rank": kpis.tester_oee_rank,
    "device_oee_rank": kpis.device_oee_rank,
    "kpi_summaries": kpis.kpi_summaries,
    "kpi_best_first": kpis.kpi_best_first,
    "bottom_testers": kpis.bottom_testers,
    "bottom_devices": kpis.bottom_devices,
    "top_performers": kpis.top_performers,
    "tester_band_counts": kpis.tester_band_counts,
    "device_band_counts": kpis.device_band_counts,
    "kpi_row_accounting": kpis.kpi_row_accounting,
    "kpi_report_columns": kpis.kpi_report_columns,
    "mean_impute": rows.mean_impute,
    "missing_flag": rows.missing_flag,
    "quality_flag": rows.quality_flag,
    "drop_stale_target": rows.drop_stale_target,
    "trusted_rows": rows.trusted_rows,
    "device_target_join": rows.device_target_join,
    "safe_divide": rows.safe_divide,
    "availability": rows.availability,
    "performance": rows.performance,
    "unit_yield": rows.unit_yield,
    "oee_metrics": rows.oee_metrics,
    "approx_distinct_devices_per_tester": history.approx_distinct_devices_per_tester,
    "approx_test_time_quantiles": history.approx_test_time_quantiles,
    "heavy_hitter_devices": history.heavy_hitter_devices,
    "restatement_changes": history.restatement_changes,
    "downtime_anomaly_scores": trends.downtime_anomaly_scores,
    "daily_tester_heartbeat": trends.daily_tester_heartbeat,
    "daily_gate_status": trends.daily_gate_status,
    "weekly_device_yield": trends.weekly_device_yield,
    "persistent_low_testers": trends.persistent_low_testers,
    "persistent_low_devices": trends.persistent_low_devices,
    "recurring_downtime": trends.recurring_downtime,
    "dominant_loss_driver": trends.dominant_loss_driver,
    "sample_aware_tester_rank": trends.sample_aware_tester_rank,
    "rolling_oee_7day": trends.rolling_oee_7day,
    "oee_trend_slope": trends.oee_trend_slope,
    "csv_scan": landing.csv_scan,
    "load_failure_status": validation.load_failure_status,
    "required_columns_check": validation.required_columns_check,
    "column_type_check": validation.column_type_check,
    "identifier_null_check": validation.identifier_null_check,
    "core_missing_rate": validation.core_missing_rate,
    "quality_gate": validation.quality_gate,
    "validate_dataset": validation.validate_dataset,
    "batch_release_gate": validation.batch_release_gate,
    "coerce_numeric": landing.coerce_numeric,
    "coerce_date": landing.coerce_date,
    "site_daily_oee": dimensions.site_daily_oee,
    "tester_downtime_pareto": dimensions.tester_downtime_pareto,
    "weighted_tester_kpis": trends.weighted_tester_kpis,
    "device_changeover_loss": trends.device_changeover_loss,
    "late_row_kpi_drift": trends.late_row_kpi_drift,
    "oee_loss_waterfall": trends.oee_loss_waterfall,
    "point_in_time_kpis": kpis.point_in_time_kpis,
    "landing_file_verdicts": landing.landing_file_verdicts,
    "landing_full_run": landing.landing_full_run,
    "fact_incremental_upsert": runs.fact_incremental_upsert,
    "tester_silent_spans": dimensions.tester_silent_spans,
    "device_yield_control": trends.device_yield_control,
    "tester_device_separation": trends.tester_device_separation,
    "mistyped_id_matches": dimensions.mistyped_id_matches,
    "gate_limit_replay": landing.gate_limit_replay,
    "kpi_report_versions": runs.kpi_report_versions,
    "performance_level_periods": trends.performance_level_periods,
}
