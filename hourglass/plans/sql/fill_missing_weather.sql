-- Missing measures filled by the station median, the weather state by its mode (largest on a tie).
WITH d AS (SELECT DISTINCT * FROM daily_records),
s AS (SELECT station_id, median(temp) AS mt, median(hum) AS mh, median(windspeed) AS mw FROM d GROUP BY ALL),
c AS (SELECT station_id, weathersit, count(*) AS n FROM d WHERE weathersit IS NOT NULL GROUP BY ALL),
m AS (SELECT station_id, arg_max(weathersit, n * 1000 + weathersit) AS mode FROM c GROUP BY ALL)
SELECT d.station_id, d.dteday, coalesce(d.temp, s.mt) AS temp, coalesce(d.hum, s.mh) AS hum,
       coalesce(d.windspeed, s.mw) AS windspeed, CAST(coalesce(d.weathersit, m.mode) AS INTEGER) AS weathersit,
       CAST((d.temp IS NULL AND s.mt IS NOT NULL)::INT + (d.hum IS NULL AND s.mh IS NOT NULL)::INT
            + (d.windspeed IS NULL AND s.mw IS NOT NULL)::INT + (d.weathersit IS NULL AND m.mode IS NOT NULL)::INT AS INTEGER) AS n_filled
FROM d LEFT JOIN s USING (station_id) LEFT JOIN m USING (station_id)
