-- Station-days on which a flag that should be constant within a day takes several values.
WITH v AS (
  SELECT station_id, CAST(ts AS DATE) AS dteday, 'is_holiday' AS column_name,
         CASE WHEN isnan(is_holiday) THEN NULL ELSE is_holiday END AS value FROM hourly_readings WHERE ts IS NOT NULL
  UNION ALL
  SELECT station_id, CAST(ts AS DATE), 'is_weekend', is_weekend FROM hourly_readings WHERE ts IS NOT NULL
  UNION ALL
  SELECT station_id, CAST(ts AS DATE), 'season', season FROM hourly_readings WHERE ts IS NOT NULL
)
SELECT station_id, dteday, column_name, count(DISTINCT value) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value
FROM v WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) > 1
