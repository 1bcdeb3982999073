SELECT dataset, rows, missing_rows, core_missing_pct FROM rates
