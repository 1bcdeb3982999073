-- Per month and tester, planned minutes split into downtime, speed and quality losses
-- and productive minutes; totals are sums of fixed-point integers (x * 2^40).
, minutes AS (
    SELECT date_trunc('month', date)::DATE AS month, tester_id,
           planned_prod_min::DOUBLE AS planned,
           planned_prod_min::DOUBLE - planned_prod_min::DOUBLE * availability AS downtime,
           planned_prod_min::DOUBLE * availability
               - planned_prod_min::DOUBLE * availability * performance AS speed,
           planned_prod_min::DOUBLE * availability * performance
               - planned_prod_min::DOUBLE * availability * performance * "yield" AS quality,
           planned_prod_min::DOUBLE * oee AS productive
    FROM eligible
),
per_key AS (
    SELECT month, tester_id, count(*)::BIGINT AS rows,
           sum(floor(planned * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / 1000000000000.0 AS planned_min,
           sum(floor(downtime * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / 1000000000000.0 AS downtime_loss_min,
           sum(floor(speed * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / 1000000000000.0 AS speed_loss_min,
           sum(floor(quality * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / 1000000000000.0 AS quality_loss_min,
           sum(floor(productive * 1000000000000.0 + 0.5)::DECIMAL(38,0))::DOUBLE / 1000000000000.0 AS productive_min
    FROM minutes GROUP BY month, tester_id
)
SELECT *, CASE WHEN planned_min > 0 THEN productive_min / planned_min END AS weighted_oee FROM per_key
