-- Every unregistered id against every registered one.
WITH loaded AS (
    SELECT 'tester' AS level, tester_id AS id, count(*) AS rows FROM tester_oee_daily GROUP BY tester_id
    UNION ALL SELECT 'device', device, count(*) FROM tester_oee_daily GROUP BY device
),
registered AS (
    SELECT 'tester' AS level, tester_id AS id FROM tester_registry
    UNION ALL SELECT 'device', device FROM device_targets
),
unknown AS (
    SELECT *, upper(trim(id, E' \t\n\r\f\x0B')) AS plain FROM loaded l
    WHERE NOT EXISTS (SELECT 1 FROM registered r WHERE r.level = l.level AND r.id = l.id)
),
known AS (
    SELECT level, upper(trim(id, E' \t\n\r\f\x0B')) AS plain, min(id) AS id FROM registered WHERE id IS NOT NULL GROUP BY ALL
),
near AS (
    SELECT u.level, u.id, k.id AS candidate, damerau_levenshtein(u.plain, k.plain) AS edits
    FROM unknown u JOIN known k ON u.level = k.level AND damerau_levenshtein(u.plain, k.plain) <= 1
),
fewest AS (
    SELECT level, id, min(edits) AS edits FROM near GROUP BY ALL
)
SELECT u.level, u.id, any_value(u.rows) AS rows, any_value(f.edits)::INTEGER AS edits, count(n.candidate) AS candidates,
       CASE WHEN count(n.candidate) = 1 THEN min(n.candidate) END AS match
FROM unknown u LEFT JOIN fewest f ON u.level = f.level AND u.id = f.id
LEFT JOIN near n ON n.level = f.level AND n.id = f.id AND n.edits = f.edits
GROUP BY u.level, u.id
