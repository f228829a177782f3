-- Worst weather code lasting at least four readings per station-day, else the most frequent code.
WITH c AS (
  SELECT station_id, CAST(ts AS DATE) AS dteday, CAST(weather_code AS INTEGER) AS code, count(*) AS n
  FROM hourly_readings WHERE ts IS NOT NULL AND weather_code IS NOT NULL AND NOT isnan(weather_code)
  GROUP BY ALL
)
SELECT station_id, dteday,
       coalesce(max(code) FILTER (WHERE n >= 4), arg_max(code, n * 1000 + code)) AS worst_code,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM c GROUP BY ALL
