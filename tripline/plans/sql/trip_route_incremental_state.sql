WITH {{decoded}}, {{accepted}},
newest AS (SELECT *, max(trip_start) OVER (PARTITION BY vin) AS open_start FROM running)
SELECT vin, max(seq) AS last_seq, arg_max(arrival_ms, seq) AS last_arrival_ms, open_start AS start_obd_timestamp,
       arg_min_null(lng, seq) AS start_lng, arg_min_null(lat, seq) AS start_lat, max(obd_time) AS end_obd_timestamp,
       arg_max_null(lng, seq) AS end_lng, arg_max_null(lat, seq) AS end_lat, arg_max(run_mileage, seq) AS mileage,
       arg_max(run_max_speed, seq) AS max_speed, arg_max(run_delay, seq) AS delay_time, arg_max(vm, seq) AS prev_mileage,
       arg_max(speed, seq) AS prev_speed, arg_max(obd_time, seq) FILTER (speed IS NOT NULL) AS prev_speed_ms
FROM newest WHERE trip_start = open_start GROUP BY vin, open_start
