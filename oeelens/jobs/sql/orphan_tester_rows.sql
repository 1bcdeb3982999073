SELECT tester_id, count(*)::BIGINT AS rows, min(date) AS first_date, max(date) AS last_date
FROM tester_oee_daily f
WHERE NOT EXISTS (SELECT 1 FROM tester_registry r WHERE r.tester_id = f.tester_id)
GROUP BY tester_id
