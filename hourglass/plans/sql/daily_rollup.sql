-- Station-day rollup of the hourly feed: first non-missing carry-over flags, means, sum, mode.
WITH h AS (
  SELECT station_id, ts, CAST(ts AS DATE) AS dteday, cnt,
         CASE WHEN isnan(t1) THEN NULL ELSE t1 END AS t1,
         CASE WHEN isnan(t2) THEN NULL ELSE t2 END AS t2,
         CASE WHEN isnan(hum) THEN NULL ELSE hum END AS hum,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
         CAST(CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END AS INTEGER) AS weather_code,
         CAST(CASE WHEN isnan(is_holiday) THEN NULL ELSE is_holiday END AS INTEGER) AS is_holiday,
         CAST(CASE WHEN isnan(is_weekend) THEN NULL ELSE is_weekend END AS INTEGER) AS is_weekend,
         CAST(CASE WHEN isnan(season) THEN NULL ELSE season END AS INTEGER) AS season
  FROM hourly_readings WHERE ts IS NOT NULL
), codes AS (
  SELECT station_id, dteday, weather_code, count(*) AS n
  FROM h WHERE weather_code IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT station_id, dteday, arg_max(weather_code, n * 1000 + weather_code) AS weather_code
  FROM codes GROUP BY ALL
), agg AS (
  SELECT station_id, dteday,
         arg_min(is_holiday, (ts, is_holiday)) FILTER (WHERE is_holiday IS NOT NULL) AS is_holiday,
         arg_min(is_weekend, (ts, is_weekend)) FILTER (WHERE is_weekend IS NOT NULL) AS is_weekend,
         arg_min(season, (ts, season)) FILTER (WHERE season IS NOT NULL) AS season,
         arg_min(CASE WHEN is_holiday = 0 AND is_weekend = 0 THEN 1 ELSE 0 END,
                 (ts, CASE WHEN is_holiday = 0 AND is_weekend = 0 THEN 1 ELSE 0 END)) AS workingday,
         avg(t1) AS t1, avg(t2) AS t2, avg(hum) AS hum, avg(wind_speed) AS wind_speed,
         CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt, count(*) AS n_hours_recorded
  FROM h GROUP BY ALL
)
SELECT a.station_id, a.dteday,
       CAST(row_number() OVER (PARTITION BY a.station_id ORDER BY a.dteday) AS BIGINT) AS instant,
       CAST(year(a.dteday) AS INTEGER) AS yr, CAST(month(a.dteday) AS INTEGER) AS mnth,
       CAST(dayofweek(a.dteday) AS INTEGER) AS weekday,
       a.is_holiday, a.is_weekend, CAST(a.workingday AS INTEGER) AS workingday, a.season, m.weather_code,
       a.t1, a.t2, a.hum, a.wind_speed, a.cnt, a.n_hours_recorded
FROM agg a LEFT JOIN modes m USING (station_id, dteday)
