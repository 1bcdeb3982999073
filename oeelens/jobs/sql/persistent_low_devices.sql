, daily AS (
    SELECT device, date, (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS daily_oee FROM eligible GROUP BY device, date
),
low AS (
    SELECT *, date - (row_number() OVER (PARTITION BY device ORDER BY date))::INTEGER AS island
    FROM daily WHERE daily_oee < 0.70e0
)
SELECT device, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
       (sum(floor(daily_oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(daily_oee)::DOUBLE) / 1000000000000.0 AS avg_oee
FROM low GROUP BY device, island HAVING count(*) >= 3
