-- Station-days with fewer than 24 hourly rows (days without rows are not listed).
SELECT station_id, CAST(ts AS DATE) AS dteday, count(*) AS n_hours_recorded, 24 - count(*) AS missing_hours
FROM hourly_readings WHERE ts IS NOT NULL
GROUP BY ALL HAVING count(*) < 24
