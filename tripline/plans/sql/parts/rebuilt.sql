-- Trips in device-time order, late packets included. Needs the `accepted` part before it.
cut AS (
  SELECT *, coalesce(obd_time - lag(obd_time) OVER (PARTITION BY vin ORDER BY obd_time, seq) > 900000, true) AS opens,
         coalesce(obd_time < pmax, false) AS was_late
  FROM marked
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vin ORDER BY obd_time, seq ROWS UNBOUNDED PRECEDING) AS trip,
         row_number() OVER (PARTITION BY vin ORDER BY obd_time, seq) AS place,
         CASE WHEN mileage <> 0 AND mileage <= 1000000 THEN mileage END AS km
  FROM cut
),
stepped AS (
  SELECT *,
    km - last_value(km IGNORE NULLS) OVER before AS step,
    CASE WHEN speed = 0 AND last_value(speed IGNORE NULLS) OVER before = 0
         THEN obd_time - last_value(CASE WHEN speed IS NOT NULL THEN obd_time END IGNORE NULLS) OVER before END AS stood
  FROM numbered
  WINDOW before AS (PARTITION BY vin, trip ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
rebuilt AS (
  SELECT vin, min(obd_time) AS start_obd_timestamp, arg_min_null(lng, place) AS start_lng, arg_min_null(lat, place) AS start_lat,
         max(obd_time) AS end_obd_timestamp, arg_max_null(lng, place) AS end_lng, arg_max_null(lat, place) AS end_lat,
         coalesce(sum(step) FILTER (step > 0 AND step < 30), 0.0) AS mileage, greatest(coalesce(max(speed), 0.0), 0.0) AS max_speed,
         CAST(coalesce(sum(stood), 0) AS BIGINT) AS delay_time, max(obd_time) - min(obd_time) AS run_time,
         count(*) AS packets, count(*) FILTER (was_late) AS late_packets
  FROM stepped GROUP BY vin, trip
)
