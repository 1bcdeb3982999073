, means AS (
    SELECT tester_id, (sum(floor(availability * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(availability)::DOUBLE) / 1000000000000.0 AS avg_availability, (sum(floor(performance * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count(performance)::DOUBLE) / 1000000000000.0 AS avg_performance,
           (sum(floor("yield" * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / count("yield")::DOUBLE) / 1000000000000.0 AS avg_yield
    FROM eligible GROUP BY tester_id
)
SELECT *, CASE WHEN avg_availability <= avg_performance AND avg_availability <= avg_yield THEN 'availability'
               WHEN avg_performance <= avg_yield THEN 'performance' ELSE 'yield' END AS driver
FROM means
