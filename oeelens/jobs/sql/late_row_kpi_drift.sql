, scored AS (
    SELECT date_trunc('month', date)::DATE AS month, tester_id, oee,
           loaded_at < (date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 2 DAY) AS on_time
    FROM eligible
),
per_key AS (
    SELECT month, tester_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE NOT on_time)::BIGINT AS late_rows,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee_all,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0)) FILTER (WHERE on_time))::DOUBLE
               / nullif(count(*) FILTER (WHERE on_time), 0)::DOUBLE / 1000000000000.0 AS avg_oee_on_time
    FROM scored GROUP BY month, tester_id
)
SELECT *, avg_oee_all - avg_oee_on_time AS drift FROM per_key
