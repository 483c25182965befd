WITH {{decoded}}, {{accepted}}
SELECT seq, vin, obd_time, trip_start AS start_obd_timestamp, CAST(pos AS INTEGER) AS pos FROM running
