-- Files held, lines released and testers moved under each limit of the missing-value gate.
, limits AS (
    SELECT unnest([0, 0.5, 1, 1.5, 2, 2.5, 3, 4, 5, 10, 100])::DOUBLE AS fail_pct
),
held AS (
    SELECT fail_pct, count(file_name) AS files_held, coalesce(sum(lines), 0) AS lines_held
    FROM limits LEFT JOIN rated ON early IS NULL AND rate > fail_pct GROUP BY fail_pct
),
filled AS (
    SELECT t.* REPLACE (coalesce(avg_test_time_sec, avg(avg_test_time_sec) OVER (PARTITION BY file_name)) AS avg_test_time_sec), rate
    FROM typed t JOIN rated r USING (file_name, arrived_at) WHERE early IS NULL
),
lines AS (
    SELECT tester_id, rate,
           (planned_prod_min - unplanned_downtime_min) / planned_prod_min
           * greatest(0.0, least(1.2e0, test_time_sec_target / nullif(avg_test_time_sec, 0)))
           * (units_out::DOUBLE / units_tested::DOUBLE) AS oee
    FROM filled JOIN device_targets USING (device)
    WHERE units_tested > 0 AND units_out BETWEEN 0 AND units_tested AND avg_test_time_sec > 0
      AND planned_prod_min > 0 AND unplanned_downtime_min BETWEEN 0 AND planned_prod_min AND test_time_sec_target IS NOT NULL
),
released AS (
    SELECT fail_pct, tester_id, oee FROM limits JOIN lines ON rate <= fail_pct
),
bands AS (
    SELECT fail_pct, tester_id,
           CASE WHEN pct >= 85 THEN 'GREEN' WHEN pct >= 70 THEN 'YELLOW' ELSE 'RED' END AS band
    FROM (
        SELECT fail_pct, tester_id,
               round_even((sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 * 100 * 100, 0) / 100 AS pct
        FROM released GROUP BY fail_pct, tester_id
    )
),
moved AS (
    SELECT l.fail_pct, count(h.tester_id) AS testers_moved
    FROM limits l
    LEFT JOIN (
        SELECT x.fail_pct, h.tester_id
        FROM limits x CROSS JOIN (SELECT * FROM bands WHERE fail_pct = 100) h
        LEFT JOIN bands b ON b.fail_pct = x.fail_pct AND b.tester_id = h.tester_id
        WHERE b.band IS DISTINCT FROM h.band
    ) h ON h.fail_pct = l.fail_pct
    GROUP BY l.fail_pct
)
SELECT fail_pct, files_held::BIGINT AS files_held, lines_held::BIGINT AS lines_held,
       (SELECT count(*) FROM released r WHERE r.fail_pct = held.fail_pct)::BIGINT AS oee_samples,
       (SELECT avg(oee) FROM released r WHERE r.fail_pct = held.fail_pct) AS avg_oee,
       testers_moved::BIGINT AS testers_moved
FROM held JOIN moved USING (fail_pct)
