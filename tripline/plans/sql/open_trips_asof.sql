WITH {{decoded}}, {{accepted}},
last AS (
  SELECT vin, arg_max(trip_start, seq) AS start_obd_timestamp, arg_max(obd_time, seq) AS end_obd_timestamp,
    arg_max(run_mileage, seq) AS mileage, arg_max(run_max_speed, seq) AS max_speed,
    arg_max(run_delay, seq) AS delay_time, max(seq) AS last_seq, arg_max(arrival_ms, seq) AS last_arrival_ms
  FROM running GROUP BY vin
)
SELECT l.*, CAST(last_arrival_ms + (floor((run.as_of - last_arrival_ms) / 900000) + 1) * 900000 AS BIGINT) AS next_tick_ms
FROM last l, run
