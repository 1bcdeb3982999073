SELECT * FROM (
    SELECT level,
           (row_number() OVER (PARTITION BY level ORDER BY avg_oee DESC, total_units_tested DESC, key ASC))::INTEGER AS pos,
           key, avg_oee_pct, oee_band, avg_yield_pct, total_units_tested, oee_samples, oee_rank
    FROM kpis
) WHERE pos <= 5
