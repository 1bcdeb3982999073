SELECT tester_id, device,
       (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee,
       (sum(floor(performance * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(performance)::DOUBLE) / 1000000000000.0 AS avg_performance,
       (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0 AS avg_yield,
       sum(units_tested)::BIGINT AS total_units_tested,
       count(*)::BIGINT AS samples
FROM eligible GROUP BY tester_id, device
