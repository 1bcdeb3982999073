SELECT date, tester_id,
       (sum(floor(availability * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(availability)::DOUBLE) / 1000000000000.0 AS avg_availability,
       (sum(floor(oee * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(oee)::DOUBLE) / 1000000000000.0 AS avg_oee,
       sum(units_tested)::BIGINT AS units_tested, sum(units_out)::BIGINT AS units_out, count(*)::BIGINT AS rows
FROM metrics GROUP BY date, tester_id
