-- Hourly coverage of every calendar day between each station's first and last reading.
WITH c AS (
  SELECT station_id, CAST(ts AS DATE) AS dteday, count(*) AS n
  FROM hourly_readings WHERE ts IS NOT NULL GROUP BY ALL
), span AS (
  SELECT station_id, min(dteday) AS lo, max(dteday) AS hi FROM c GROUP BY ALL
), cal AS (
  SELECT station_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dteday FROM span
)
SELECT cal.station_id, cal.dteday, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows,
       coalesce(c.n, 0) / 24.0 AS coverage,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'absent' WHEN c.n < 24 THEN 'partial'
            WHEN c.n = 24 THEN 'full' ELSE 'over_full' END AS status,
       CAST(greatest(24 - coalesce(c.n, 0), 0) AS BIGINT) AS missing_hours
FROM cal LEFT JOIN c USING (station_id, dteday)
