-- KPIs over distinct rows with the target in force on each date, beside the mean OEE of kpi_summaries.
, once AS (
    SELECT DISTINCT * FROM tester_oee_daily
),
trusted_once AS (
    SELECT * REPLACE (coalesce(avg_test_time_sec, (SELECT avg(avg_test_time_sec) FROM once)) AS avg_test_time_sec) FROM once
),
targeted AS (
    SELECT f.*, (SELECT max({'since': d.updated_at, 'target': d.test_time_sec_target}) FROM device_targets d
                 WHERE d.device = f.device AND d.updated_at < f.date + INTERVAL 1 DAY).target AS target
    FROM trusted_once f
    WHERE units_tested > 0 AND units_out BETWEEN 0 AND units_tested AND avg_test_time_sec > 0
      AND planned_prod_min > 0 AND unplanned_downtime_min BETWEEN 0 AND planned_prod_min
),
measured AS (
    SELECT tester_id, device, units_tested, units_out::DOUBLE / units_tested::DOUBLE AS y,
           (planned_prod_min - unplanned_downtime_min) / planned_prod_min
               * least(greatest(target / avg_test_time_sec, 0.0), 1.2e0) * (units_out::DOUBLE / units_tested::DOUBLE) AS o
    FROM targeted WHERE target IS NOT NULL
),
levels AS (
    SELECT 'tester' AS level, tester_id AS key, * FROM measured UNION ALL SELECT 'device', device, * FROM measured
),
grouped AS (
    SELECT level, key,
           (sum(floor(o * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(o)::DOUBLE) / 1000000000000.0 AS avg_oee,
           (sum(floor(y * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(y)::DOUBLE) / 1000000000000.0 AS avg_yield,
           sum(units_tested)::BIGINT AS total_units_tested, count(*) AS oee_samples
    FROM levels GROUP BY level, key
),
rounded AS (
    SELECT *, round_even(avg_oee * 100 * 100, 0) / 100 AS avg_oee_pct, round_even(avg_yield * 100 * 100, 0) / 100 AS avg_yield_pct
    FROM grouped
)
SELECT g.*, CASE WHEN g.avg_oee_pct >= 85 THEN 'GREEN' WHEN g.avg_oee_pct >= 70 THEN 'YELLOW' ELSE 'RED' END AS oee_band,
       rank() OVER (PARTITION BY level ORDER BY g.avg_oee DESC) AS oee_rank, k.avg_oee AS reported_avg_oee
FROM rounded g LEFT JOIN kpis k USING (level, key)
