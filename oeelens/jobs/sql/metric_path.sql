-- Shared steps of the KPI path, as DuckDB CTEs: whole-table mean fill, row labels,
-- the device target join, the OEE factors, eligible rows and both KPI levels.
-- Means of ratios use the exact fixed-point form (sum of round(x * 2^40) as integers).
fill AS (
    SELECT avg(avg_test_time_sec) AS mean_test_time FROM tester_oee_daily
),
filled AS (
    SELECT f.date, f.tester_id, f.device,
           coalesce(f.avg_test_time_sec, (SELECT mean_test_time FROM fill)) AS avg_test_time_sec,
           f.units_tested, f.units_out, f.planned_prod_min, f.unplanned_downtime_min, f.loaded_at,
           (f.avg_test_time_sec IS NULL AND (SELECT mean_test_time FROM fill) IS NOT NULL) AS imputed
    FROM tester_oee_daily f
),
ruled AS (
    SELECT *,
           CASE
               WHEN avg_test_time_sec IS NULL OR units_tested IS NULL OR units_out IS NULL
                    OR planned_prod_min IS NULL OR unplanned_downtime_min IS NULL THEN 'missing_measure'
               WHEN units_tested <= 0 THEN 'units_tested_not_positive'
               WHEN units_out < 0 THEN 'units_out_negative'
               WHEN units_out > units_tested THEN 'units_out_above_tested'
               WHEN avg_test_time_sec <= 0 THEN 'test_time_not_positive'
               WHEN planned_prod_min <= 0 THEN 'planned_not_positive'
               WHEN unplanned_downtime_min < 0 THEN 'downtime_negative'
               WHEN unplanned_downtime_min > planned_prod_min THEN 'downtime_above_planned'
           END AS rule
    FROM filled
),
labelled AS (
    SELECT *,
           CASE WHEN rule IS NULL THEN 'OK' WHEN rule = 'missing_measure' THEN 'MISSING_DATA'
                ELSE 'BAD_DATA' END AS quality_flag
    FROM ruled
),
joined AS (
    SELECT l.*, d.test_time_sec_target
    FROM labelled l LEFT JOIN device_targets d ON l.device = d.device
),
factored AS (
    SELECT *,
           CASE WHEN planned_prod_min > 0
                THEN (planned_prod_min - unplanned_downtime_min) / planned_prod_min END AS availability,
           CASE WHEN avg_test_time_sec > 0 THEN
                CASE WHEN test_time_sec_target / avg_test_time_sec < 0 THEN 0.0
                     WHEN test_time_sec_target / avg_test_time_sec > 1.2e0 THEN 1.2e0
                     ELSE test_time_sec_target / avg_test_time_sec END
           END AS performance,
           CASE WHEN units_tested > 0 THEN units_out::DOUBLE / units_tested::DOUBLE END AS "yield"
    FROM joined
),
metrics AS (
    SELECT date, tester_id, device, avg_test_time_sec, units_tested, units_out, planned_prod_min,
           unplanned_downtime_min, loaded_at, test_time_sec_target, availability, performance, "yield",
           availability * performance * "yield" AS oee
    FROM factored
    WHERE quality_flag = 'OK'
),
eligible AS (
    SELECT * FROM metrics WHERE oee IS NOT NULL AND "yield" IS NOT NULL
),
kpi_groups AS (
    SELECT 'tester' AS level, tester_id AS key,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee,
           (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0 AS avg_yield,
           sum(units_tested)::BIGINT AS total_units_tested,
           count(oee)::BIGINT AS oee_samples
    FROM eligible GROUP BY tester_id
    UNION ALL
    SELECT 'device' AS level, device AS key,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0,
           (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0,
           sum(units_tested)::BIGINT,
           count(oee)::BIGINT
    FROM eligible GROUP BY device
),
kpi_pct AS (
    SELECT *,
           round_even(avg_oee * 100 * 100, 0) / 100 AS avg_oee_pct,
           round_even(avg_yield * 100 * 100, 0) / 100 AS avg_yield_pct
    FROM kpi_groups
),
kpis AS (
    SELECT level, key, avg_oee, avg_yield, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct,
           CASE WHEN avg_oee_pct IS NULL OR isnan(avg_oee_pct) THEN 'NO_DATA'
                WHEN avg_oee_pct >= 85 THEN 'GREEN'
                WHEN avg_oee_pct >= 70 THEN 'YELLOW'
                ELSE 'RED' END AS oee_band,
           (rank() OVER (PARTITION BY level ORDER BY avg_oee DESC))::BIGINT AS oee_rank
    FROM kpi_pct
)
