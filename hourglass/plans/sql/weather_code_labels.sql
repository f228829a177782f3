-- Weather codes seen in the feed with their label; an unknown code labels itself.
SELECT CAST(h.weather_code AS INTEGER) AS weather_code,
       coalesce(w.label, CAST(CAST(h.weather_code AS INTEGER) AS VARCHAR)) AS label, count(*) AS n_rows
FROM hourly_readings h LEFT JOIN weather_codes w ON w.weather_code = CAST(h.weather_code AS INTEGER)
WHERE h.weather_code IS NOT NULL AND NOT isnan(h.weather_code)
GROUP BY 1, 2
