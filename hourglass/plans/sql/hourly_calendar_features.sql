-- Calendar fields and the working-day flag of every hourly reading with a timestamp.
SELECT station_id, ts, message_id,
       CASE WHEN isnan(is_holiday) THEN NULL ELSE is_holiday END AS is_holiday, is_weekend,
       CAST(ts AS DATE) AS dteday, CAST(year(ts) AS INTEGER) AS yr, CAST(month(ts) AS INTEGER) AS mnth,
       CAST(dayofweek(ts) AS INTEGER) AS weekday,
       CASE WHEN is_holiday = 0 AND is_weekend = 0 THEN 1 ELSE 0 END AS workingday
FROM hourly_readings WHERE ts IS NOT NULL
