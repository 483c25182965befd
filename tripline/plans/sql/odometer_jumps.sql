WITH {{decoded}}, {{accepted}}
SELECT seq, vin, trip_start AS start_obd_timestamp, prev_vm AS prev_mileage, vm AS mileage, vm - prev_vm AS d
FROM running WHERE vm IS NOT NULL AND prev_vm IS NOT NULL AND (vm - prev_vm < 0 OR vm - prev_vm >= 30)
