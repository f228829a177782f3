-- Readings per weather code, the missing code included.
SELECT CAST(CASE WHEN isnan(weather_code) THEN NULL ELSE weather_code END AS INTEGER) AS weather_code,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM hourly_readings) AS share
FROM hourly_readings GROUP BY 1
