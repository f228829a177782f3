-- Distance to the station's nearest holiday and the one-to-three-day buffer flag.
WITH d AS (SELECT DISTINCT station_id, dteday, holiday FROM (SELECT DISTINCT * FROM daily_records)),
h AS (SELECT station_id, dteday AS hday FROM d WHERE holiday = 1),
m AS (SELECT d.station_id, d.dteday, min(abs(date_diff('day', h.hday, d.dteday))) AS dist
      FROM d LEFT JOIN h USING (station_id) GROUP BY ALL)
SELECT station_id, dteday, CAST(dist AS INTEGER) AS nearest_holiday_days,
       CASE WHEN dist BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS holiday_buffer
FROM m
