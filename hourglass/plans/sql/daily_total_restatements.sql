-- Per city and day: rentals known 24 hours after the day's end and now, with the station-hours added and corrected since.
WITH final AS (
  SELECT city_id, station_id, ts, cnt FROM hourly_readings WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, station_id, ts ORDER BY received_at DESC, message_id DESC) = 1
), published AS (
  SELECT city_id, station_id, ts, cnt FROM hourly_readings
  WHERE ts IS NOT NULL AND received_at < CAST(ts AS DATE) + INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY city_id, station_id, ts ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT f.city_id, CAST(f.ts AS DATE) AS dteday,
       CAST(coalesce(sum(p.cnt), 0) AS BIGINT) AS cnt_published, CAST(coalesce(sum(f.cnt), 0) AS BIGINT) AS cnt_final,
       CAST(coalesce(sum(f.cnt), 0) - coalesce(sum(p.cnt), 0) AS BIGINT) AS change,
       count(*) FILTER (WHERE p.ts IS NULL) AS n_added,
       count(*) FILTER (WHERE p.ts IS NOT NULL AND p.cnt IS DISTINCT FROM f.cnt) AS n_corrected
FROM final f LEFT JOIN published p ON f.city_id = p.city_id AND f.station_id = p.station_id AND f.ts = p.ts
GROUP BY 1, 2
