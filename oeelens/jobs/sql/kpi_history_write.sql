, monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, 'tester' AS level, tester_id AS key,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee, (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0 AS avg_yield,
           sum(units_tested)::BIGINT AS total_units_tested, count(oee)::BIGINT AS oee_samples
    FROM eligible GROUP BY date_trunc('month', date)::DATE, tester_id
    UNION ALL
    SELECT date_trunc('month', date)::DATE, 'device', device,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0, (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0,
           sum(units_tested)::BIGINT, count(oee)::BIGINT
    FROM eligible GROUP BY date_trunc('month', date)::DATE, device
),
monthly_pct AS (
    SELECT *, round_even(avg_oee * 100 * 100, 0) / 100 AS avg_oee_pct,
           round_even(avg_yield * 100 * 100, 0) / 100 AS avg_yield_pct
    FROM monthly
)
SELECT month, level, key, avg_oee, avg_yield, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct,
       CASE WHEN avg_oee_pct IS NULL OR isnan(avg_oee_pct) THEN 'NO_DATA' WHEN avg_oee_pct >= 85 THEN 'GREEN'
            WHEN avg_oee_pct >= 70 THEN 'YELLOW' ELSE 'RED' END AS oee_band,
       (rank() OVER (PARTITION BY month, level ORDER BY avg_oee DESC))::BIGINT AS oee_rank
FROM monthly_pct
