-- Each monthly report computed anew from the rows loaded by then, and the runs of equal figures.
WITH reports AS (
    SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH))::DATE AS report
    FROM tester_oee_daily
),
merged AS (
    SELECT r.report, f.* FROM reports r JOIN tester_oee_daily f ON f.loaded_at < r.report + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY report, date, tester_id, device
                               ORDER BY loaded_at DESC, units_tested DESC NULLS LAST, units_out DESC NULLS LAST, planned_prod_min DESC NULLS LAST,
                                        unplanned_downtime_min DESC NULLS LAST, avg_test_time_sec DESC NULLS LAST) = 1
),
filled AS (
    SELECT * REPLACE (coalesce(avg_test_time_sec, avg(avg_test_time_sec) OVER (PARTITION BY report)) AS avg_test_time_sec) FROM merged
),
eligible AS (
    SELECT report, date_trunc('month', date)::DATE AS month, tester_id, device, units_tested, units_out::DOUBLE / units_tested::DOUBLE AS "yield",
           (planned_prod_min - unplanned_downtime_min) / planned_prod_min
           * greatest(0.0, least(1.2e0, test_time_sec_target / nullif(avg_test_time_sec, 0))) * (units_out::DOUBLE / units_tested::DOUBLE) AS oee
    FROM filled JOIN device_targets USING (device)
    WHERE units_tested > 0 AND units_out BETWEEN 0 AND units_tested AND avg_test_time_sec > 0
      AND planned_prod_min > 0 AND unplanned_downtime_min BETWEEN 0 AND planned_prod_min AND test_time_sec_target IS NOT NULL
),
shown AS (
    SELECT report, month, level, key, sum(units_tested)::BIGINT AS total_units_tested, count(*) AS oee_samples,
           round_even((sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(*)::DOUBLE) / 1000000000000.0 * 100 * 100, 0) / 100 AS avg_oee_pct,
           round_even((sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(*)::DOUBLE) / 1000000000000.0 * 100 * 100, 0) / 100 AS avg_yield_pct
    FROM (SELECT *, 'tester' AS level, tester_id AS key FROM eligible UNION ALL SELECT *, 'device', device FROM eligible)
    GROUP BY report, month, level, key
),
runs AS (
    SELECT *, date_diff('month', DATE '2000-01-01', report) - row_number() OVER (
                  PARTITION BY month, level, key, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct ORDER BY report) AS run
    FROM shown
)
SELECT month, level, key, min(report) AS first_report, max(report) AS last_report, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct,
       max(report) = (SELECT max(report) FROM reports) AS current
FROM runs GROUP BY month, level, key, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct, run
