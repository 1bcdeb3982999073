SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY avg_oee ASC, total_units_tested DESC, key ASC))::INTEGER AS pos,
           key AS device, avg_oee_pct, oee_band, avg_yield_pct, total_units_tested, oee_samples, oee_rank
    FROM kpis WHERE level = 'device'
) WHERE pos <= 5
