SELECT dataset, status, rate_pct, warn_pct, fail_pct FROM gates
