-- Rentals per city and day, reporting stations, and the country's public-holiday flag.
WITH d AS (
  SELECT city_id, CAST(ts AS DATE) AS dteday, count(DISTINCT station_id) AS n_stations, count(*) AS n_rows,
         CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt
  FROM hourly_readings WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT d.city_id, c.city_code, d.dteday, d.n_stations, d.n_rows, d.cnt,
       CASE WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.country_code = c.country_code AND h.holiday_date = d.dteday)
            THEN 1 ELSE 0 END AS is_holiday
FROM d LEFT JOIN cities c USING (city_id)
