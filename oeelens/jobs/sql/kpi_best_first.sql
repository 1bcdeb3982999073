SELECT level, key,
       (row_number() OVER (PARTITION BY level ORDER BY avg_oee DESC, total_units_tested DESC, key ASC))::INTEGER AS pos,
       avg_oee, avg_yield, total_units_tested, oee_samples, avg_oee_pct, avg_yield_pct, oee_band, oee_rank
FROM kpis
