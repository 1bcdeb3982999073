SELECT key AS tester_id, avg_oee, avg_yield, avg_oee_pct, avg_yield_pct FROM kpis WHERE level = 'tester'
