SELECT date_trunc('week', date)::DATE AS week_start, device,
       (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0 AS avg_yield, count(*)::BIGINT AS samples, sum(units_tested)::BIGINT AS units_tested
FROM eligible GROUP BY date_trunc('week', date)::DATE, device
HAVING count(*) >= 30
