, daily AS (
    SELECT tester_id, date, (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS daily_oee, count(DISTINCT device) AS devices
    FROM eligible GROUP BY tester_id, date
),
per_tester AS (
    SELECT tester_id,
           count(*) FILTER (WHERE devices = 1)::BIGINT AS single_device_days,
           count(*) FILTER (WHERE devices <> 1)::BIGINT AS changeover_days,
           (sum(floor(daily_oee * 1000000000000.0 + 0.5)::DECIMAL(38,0)) FILTER (WHERE devices = 1))::DOUBLE
               / nullif(count(*) FILTER (WHERE devices = 1), 0)::DOUBLE / 1000000000000.0 AS single_device_oee,
           (sum(floor(daily_oee * 1000000000000.0 + 0.5)::DECIMAL(38,0)) FILTER (WHERE devices <> 1))::DOUBLE
               / nullif(count(*) FILTER (WHERE devices <> 1), 0)::DOUBLE / 1000000000000.0 AS changeover_oee
    FROM daily GROUP BY tester_id
)
SELECT *, single_device_oee - changeover_oee AS changeover_loss FROM per_tester
