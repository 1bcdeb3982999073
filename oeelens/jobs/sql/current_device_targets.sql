SELECT device, test_time_sec_target, package, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY updated_at DESC, test_time_sec_target DESC) AS r
    FROM device_targets
) WHERE r = 1
