WITH {{decoded}}, {{accepted}},
em AS (
  SELECT r.*, CAST(floor((coalesce(next_arrival, run.as_of) - arrival_ms) / 900000) AS BIGINT) AS n_ticks,
         coalesce(next_new, false) AS gap
  FROM running r, run
),
firsts AS (
  SELECT vin, trip_start,
    arg_min(obd_time, seq) AS end_obd_timestamp, arg_min(run_mileage, seq) AS mileage,
    arg_min(run_max_speed, seq) AS max_speed, arg_min(run_delay, seq) AS delay_time,
    arg_max(CASE WHEN gap THEN next_obd ELSE arrival_ms + n_ticks * 900000 END, seq) AS stop_obd_timestamp,
    arg_max(obd_time, seq) AS last_end
  FROM em WHERE n_ticks >= 1 OR gap GROUP BY vin, trip_start
)
SELECT f.vin, f.trip_start AS start_obd_timestamp, end_obd_timestamp, mileage, max_speed, delay_time,
       stop_obd_timestamp, stop_obd_timestamp - last_end AS stop_time, fl.truck_id
FROM firsts f LEFT JOIN fleet fl ON f.vin = fl.vin
