, per_date AS (
    SELECT date, count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE quality_flag = 'MISSING_DATA')::BIGINT AS missing_rows,
           count(*) FILTER (WHERE quality_flag = 'BAD_DATA')::BIGINT AS bad_rows
    FROM labelled GROUP BY date
)
SELECT *, CASE WHEN rows > 0 THEN 100.0 * missing_rows::DOUBLE / rows::DOUBLE END AS core_missing_pct,
       CASE WHEN 100.0 * missing_rows::DOUBLE / rows::DOUBLE > 2.0 THEN 'FAIL'
            WHEN 100.0 * missing_rows::DOUBLE / rows::DOUBLE > 0.5 THEN 'WARN' ELSE 'PASS' END AS status
FROM per_date
