, daily AS (
    SELECT tester_id, date, (sum(floor(availability * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(availability)::DOUBLE) / 1000000000000.0 AS daily_availability FROM metrics GROUP BY tester_id, date
)
SELECT tester_id, date_trunc('week', date)::DATE AS week_start, count(*)::INTEGER AS low_days,
       min(daily_availability) AS min_availability
FROM daily WHERE daily_availability < 0.85e0
GROUP BY tester_id, date_trunc('week', date)::DATE HAVING count(*) >= 3
