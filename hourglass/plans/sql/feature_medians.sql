-- Median of each anomaly feature per station over all its records.
WITH d AS (SELECT DISTINCT * FROM daily_records),
v AS (
  SELECT station_id, 'temp' AS feature, temp AS value FROM d
  UNION ALL SELECT station_id, 'atemp', atemp FROM d
  UNION ALL SELECT station_id, 'hum', hum FROM d
  UNION ALL SELECT station_id, 'windspeed', windspeed FROM d
  UNION ALL SELECT station_id, 'weathersit', CAST(weathersit AS DOUBLE) FROM d
  UNION ALL SELECT station_id, 'cnt', CAST(cnt AS DOUBLE) FROM d
)
SELECT station_id, feature, median(value) AS median FROM v GROUP BY ALL
