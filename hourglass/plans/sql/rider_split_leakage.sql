-- Share of days on which casual plus registered rentals equal the total, per station.
SELECT station_id, count(*) AS n_days, count(*) FILTER (WHERE casual + registered = cnt) AS n_equal,
       count(*) FILTER (WHERE casual + registered = cnt) / count(*) AS share
FROM (SELECT DISTINCT * FROM daily_records) GROUP BY station_id
