, daily AS (
    SELECT tester_id, date, (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS daily_oee FROM eligible GROUP BY tester_id, date
)
SELECT tester_id, regr_slope(daily_oee, (date - DATE '1970-01-01')::DOUBLE) AS slope, count(*)::BIGINT AS n_days,
       min(date) AS first_date, max(date) AS last_date
FROM daily GROUP BY tester_id HAVING count(*) >= 2
