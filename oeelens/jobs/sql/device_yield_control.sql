-- Each week's yield in standard errors around the device's mean; limits from the mean step between weeks.
, weekly AS (
    SELECT device, date_trunc('week', date)::DATE AS week_start,
           sum(units_tested)::BIGINT AS units_tested, sum(units_out)::BIGINT AS units_out
    FROM (SELECT DISTINCT * FROM labelled WHERE quality_flag = 'OK') GROUP BY ALL
),
centred AS (
    SELECT w.*, w.units_out / w.units_tested AS "yield", c.centre,
           sqrt(c.centre * (1 - c.centre) / w.units_tested) AS s,
           row_number() OVER (PARTITION BY w.device ORDER BY week_start) AS week
    FROM weekly w JOIN (SELECT device, sum(units_out) / sum(units_tested) AS centre FROM weekly GROUP BY device) c
      ON w.device IS NOT DISTINCT FROM c.device
),
widths AS (
    SELECT a.device, avg(abs((a."yield" - a.centre) / a.s - (b."yield" - b.centre) / b.s)) / 1.128 AS k
    FROM centred a JOIN centred b ON a.device IS NOT DISTINCT FROM b.device AND a.week = b.week + 1
    WHERE a.s > 0 AND b.s > 0 GROUP BY a.device
),
limited AS (
    SELECT c.*, centre - 3 * k * s AS lower_limit, centre + 3 * k * s AS upper_limit
    FROM centred c LEFT JOIN widths w ON c.device IS NOT DISTINCT FROM w.device
)
SELECT device, week_start, units_tested, units_out, "yield", centre, lower_limit, upper_limit,
       CASE WHEN "yield" < lower_limit THEN 'LOW' WHEN "yield" > upper_limit THEN 'HIGH' END AS signal,
       week - coalesce((SELECT max(o.week) FROM limited o WHERE o.device IS NOT DISTINCT FROM l.device
                        AND o.week <= l.week AND o."yield" >= o.centre), 0) AS weeks_below
FROM limited l
