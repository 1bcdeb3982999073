, t AS (
    SELECT sum(oee_samples) FILTER (WHERE level = 'tester')::BIGINT AS tester_samples,
           sum(oee_samples) FILTER (WHERE level = 'device')::BIGINT AS device_samples,
           (SELECT count(*) FROM eligible)::BIGINT AS eligible_rows,
           sum(total_units_tested) FILTER (WHERE level = 'tester')::BIGINT AS tester_units,
           sum(total_units_tested) FILTER (WHERE level = 'device')::BIGINT AS device_units,
           (SELECT sum(units_tested) FROM eligible)::BIGINT AS eligible_units
    FROM kpi_groups
)
SELECT *, coalesce(tester_samples = device_samples AND device_samples = eligible_rows
                   AND tester_units = device_units AND device_units = eligible_units, false) AS balanced
FROM t
