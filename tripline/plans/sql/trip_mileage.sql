WITH {{decoded}}, {{accepted}}
SELECT vin, trip_start AS start_obd_timestamp, arg_max(run_mileage, seq) AS mileage, count(vm) AS valid_readings
FROM running GROUP BY vin, trip_start
