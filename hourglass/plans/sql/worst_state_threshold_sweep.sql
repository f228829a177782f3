-- Agreement of the worst-state rule with the trusted daily weather state at each minimum duration.
WITH c AS (
  SELECT station_id, CAST(ts AS DATE) AS dteday, CAST(weather_code AS INTEGER) AS code, count(*) AS n
  FROM hourly_readings WHERE ts IS NOT NULL AND weather_code IS NOT NULL AND NOT isnan(weather_code)
  GROUP BY ALL
), t AS (SELECT unnest([1, 2, 3, 4, 5, 6, 8, 10, 12]) AS k),
w AS (
  SELECT t.k, station_id, dteday,
         coalesce(max(code) FILTER (WHERE n >= t.k), arg_max(code, n * 1000 + code)) AS worst_code
  FROM c, t GROUP BY ALL
), d AS (SELECT DISTINCT * FROM daily_records)
SELECT CAST(k AS INTEGER) AS min_hours, count(*) AS n_days,
       CAST(sum(CASE WHEN worst_code = weathersit THEN 1 ELSE 0 END) AS BIGINT) AS n_match,
       sum(CASE WHEN worst_code = weathersit THEN 1 ELSE 0 END) / count(*) AS match_rate
FROM w JOIN d USING (station_id, dteday) WHERE d.weathersit IS NOT NULL GROUP BY k
