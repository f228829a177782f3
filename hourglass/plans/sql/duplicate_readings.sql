-- Rows, fully repeated rows beyond each first copy, and repeated station-hours.
SELECT (SELECT count(*) FROM hourly_readings) AS n_rows,
       (SELECT count(*) FROM hourly_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hourly_readings)) AS n_duplicate_rows,
       (SELECT count(*) FROM hourly_readings WHERE ts IS NOT NULL)
         - (SELECT count(*) FROM (SELECT DISTINCT station_id, ts FROM hourly_readings WHERE ts IS NOT NULL)) AS n_repeated_station_hours
