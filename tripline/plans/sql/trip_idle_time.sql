WITH {{decoded}}, {{accepted}}
SELECT vin, start_obd_timestamp, delay_time FROM trip_rows
