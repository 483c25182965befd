WITH {{decoded}}, {{accepted}}
SELECT vin, trip_start AS start_obd_timestamp, obd_time AS end_obd_timestamp, next_obd AS stop_obd_timestamp,
       next_obd - obd_time AS stop_time, next_arrival AS emitted_ms, run_mileage AS mileage,
       run_max_speed AS max_speed, run_delay AS delay_time
FROM running WHERE next_new
