WITH {{decoded}}, {{accepted}}
SELECT vin, start_obd_timestamp, max_speed FROM trip_rows
