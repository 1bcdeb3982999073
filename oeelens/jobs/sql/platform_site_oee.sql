SELECT r.platform, r.site, (sum(floor(e.oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(e.oee)::DOUBLE) / 1000000000000.0 AS avg_oee, (sum(floor(e."yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(e."yield")::DOUBLE) / 1000000000000.0 AS avg_yield,
       sum(e.units_tested)::BIGINT AS total_units_tested, count(*)::BIGINT AS samples,
       count(DISTINCT e.tester_id)::BIGINT AS testers
FROM eligible e LEFT JOIN tester_registry r ON e.tester_id = r.tester_id
GROUP BY r.platform, r.site
