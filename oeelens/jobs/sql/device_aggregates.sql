SELECT key AS device, avg_oee, avg_yield, total_units_tested, oee_samples FROM kpi_groups WHERE level = 'device'
