SELECT key AS tester_id, avg_oee_pct, oee_band, avg_yield_pct, total_units_tested, oee_samples, oee_rank
FROM kpis WHERE level = 'tester'
