SELECT e.date, r.site, (sum(floor(e.oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(e.oee)::DOUBLE) / 1000000000000.0 AS avg_oee, sum(e.units_tested)::BIGINT AS units_tested,
       sum(e.unplanned_downtime_min)::DOUBLE AS downtime_min, count(DISTINCT e.tester_id)::BIGINT AS testers,
       count(*)::BIGINT AS samples
FROM eligible e LEFT JOIN tester_registry r ON e.tester_id = r.tester_id
GROUP BY e.date, r.site
