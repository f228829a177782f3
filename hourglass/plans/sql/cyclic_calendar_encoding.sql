-- Month and weekday as sine and cosine pairs.
SELECT DISTINCT station_id, dteday, sin(2 * pi() * mnth / 12) AS mnth_sin, cos(2 * pi() * mnth / 12) AS mnth_cos,
       sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos
FROM (SELECT DISTINCT * FROM daily_records)
