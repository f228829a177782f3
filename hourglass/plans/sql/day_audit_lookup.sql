-- Every station's record on 2024-01-01, as stored.
SELECT DISTINCT station_id, dteday, weathersit, temp, atemp, hum, windspeed, cnt
FROM daily_records WHERE dteday = DATE '2024-01-01'
