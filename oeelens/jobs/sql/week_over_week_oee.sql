, weekly AS (
    SELECT tester_id, date_trunc('week', date)::DATE AS week_start, (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee
    FROM eligible GROUP BY tester_id, date_trunc('week', date)::DATE
)
SELECT w.tester_id, w.week_start, w.avg_oee, p.avg_oee AS prev_avg_oee, w.avg_oee - p.avg_oee AS change
FROM weekly w LEFT JOIN weekly p ON p.tester_id = w.tester_id AND p.week_start = w.week_start - INTERVAL 7 DAY
