-- Fact rows labelled as a stream labels them (no whole-table mean), with OEE factors.
stream_labelled AS (
    SELECT *,
           CASE WHEN avg_test_time_sec IS NULL OR units_tested IS NULL OR units_out IS NULL
                     OR planned_prod_min IS NULL OR unplanned_downtime_min IS NULL THEN 'MISSING_DATA'
                WHEN units_tested <= 0 OR units_out < 0 OR units_out > units_tested OR avg_test_time_sec <= 0
                     OR planned_prod_min <= 0 OR unplanned_downtime_min < 0
                     OR unplanned_downtime_min > planned_prod_min THEN 'BAD_DATA'
                ELSE 'OK' END AS quality_flag
    FROM tester_oee_daily
),
stream_factored AS (
    SELECT l.*, d.test_time_sec_target,
           CASE WHEN l.planned_prod_min > 0
                THEN (l.planned_prod_min - l.unplanned_downtime_min) / l.planned_prod_min END AS availability,
           CASE WHEN l.avg_test_time_sec > 0 THEN
                CASE WHEN d.test_time_sec_target / l.avg_test_time_sec < 0 THEN 0.0
                     WHEN d.test_time_sec_target / l.avg_test_time_sec > 1.2e0 THEN 1.2e0
                     ELSE d.test_time_sec_target / l.avg_test_time_sec END
           END AS performance,
           CASE WHEN l.units_tested > 0 THEN l.units_out::DOUBLE / l.units_tested::DOUBLE END AS "yield"
    FROM stream_labelled l LEFT JOIN device_targets d ON l.device = d.device
    WHERE l.quality_flag = 'OK'
),
stream_metrics AS (
    SELECT *, availability * performance * "yield" AS oee FROM stream_factored
)
