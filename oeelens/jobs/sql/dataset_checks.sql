-- Per dataset: identifier null counts and the core missing rate after the mean fill, for the
-- columns the contracts table declares (fact: date, tester_id, device; five measures with a
-- filled test time; devices: device and target; testers: tester_id and platform).
id_nulls AS (
    SELECT 'oee' AS dataset, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL)::BIGINT AS null_count FROM tester_oee_daily
    UNION ALL SELECT 'oee', 'tester_id', count(*) FILTER (WHERE tester_id IS NULL)::BIGINT FROM tester_oee_daily
    UNION ALL SELECT 'oee', 'device', count(*) FILTER (WHERE device IS NULL)::BIGINT FROM tester_oee_daily
    UNION ALL SELECT 'devices', 'device', count(*) FILTER (WHERE device IS NULL)::BIGINT FROM device_targets
    UNION ALL SELECT 'testers', 'tester_id', count(*) FILTER (WHERE tester_id IS NULL)::BIGINT FROM tester_registry
),
fatal AS (
    SELECT n.* FROM id_nulls n
    SEMI JOIN dataset_contracts c ON c.dataset = n.dataset AND c.column_name = n.column_name AND c.not_null
    WHERE n.null_count > 0
),
missing AS (
    SELECT 'oee' AS dataset, count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE units_tested IS NULL OR units_out IS NULL OR planned_prod_min IS NULL
                            OR unplanned_downtime_min IS NULL
                            OR (SELECT count(avg_test_time_sec) FROM tester_oee_daily) = 0)::BIGINT AS missing_rows
    FROM tester_oee_daily
    UNION ALL
    SELECT 'devices', count(*)::BIGINT,
           count(*) FILTER (WHERE device IS NULL OR test_time_sec_target IS NULL)::BIGINT FROM device_targets
    UNION ALL
    SELECT 'testers', count(*)::BIGINT,
           count(*) FILTER (WHERE tester_id IS NULL OR platform IS NULL)::BIGINT FROM tester_registry
),
rates AS (
    SELECT m.*, CASE WHEN rows > 0 THEN 100.0 * missing_rows::DOUBLE / rows::DOUBLE END AS core_missing_pct,
           t.warn_pct, t.fail_pct
    FROM missing m JOIN (SELECT DISTINCT dataset, warn_pct, fail_pct FROM dataset_contracts) t USING (dataset)
),
gates AS (
    SELECT dataset,
           CASE WHEN core_missing_pct > fail_pct THEN 'FAIL' WHEN core_missing_pct > warn_pct THEN 'WARN'
                ELSE 'PASS' END AS status,
           round_even(core_missing_pct * 100, 0) / 100 AS rate_pct, warn_pct, fail_pct
    FROM rates
),
statuses AS (
    SELECT dataset, CASE WHEN dataset IN (SELECT dataset FROM fatal) THEN 'FAIL' ELSE status END AS status
    FROM gates
)
