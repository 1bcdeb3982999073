, sums AS (
    SELECT tester_id, sum(units_tested)::BIGINT AS units_tested, sum(units_out)::BIGINT AS units_out,
           sum(planned_prod_min)::DOUBLE AS planned_min, sum(unplanned_downtime_min)::DOUBLE AS downtime_min,
           (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS mean_oee, count(*)::BIGINT AS samples
    FROM eligible GROUP BY tester_id
)
SELECT tester_id, units_tested, units_out,
       CASE WHEN units_tested > 0 THEN units_out::DOUBLE / units_tested::DOUBLE END AS weighted_yield,
       planned_min, downtime_min,
       CASE WHEN planned_min > 0 THEN (planned_min - downtime_min) / planned_min END AS weighted_availability,
       mean_oee, samples
FROM sums
