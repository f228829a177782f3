-- Runs of consecutive hours without a reading between each station's first and last reading.
WITH hrs AS (SELECT DISTINCT station_id, ts FROM hourly_readings WHERE ts IS NOT NULL),
g AS (SELECT station_id, ts, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS prev FROM hrs)
SELECT station_id, prev + INTERVAL 1 HOUR AS first_missing, ts - INTERVAL 1 HOUR AS last_missing,
       CAST(date_diff('hour', prev, ts) - 1 AS BIGINT) AS n_hours
FROM g WHERE prev IS NOT NULL AND date_diff('hour', prev, ts) > 1
