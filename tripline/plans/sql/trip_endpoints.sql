WITH {{decoded}}, {{accepted}}
SELECT vin, start_obd_timestamp, start_lng, start_lat, end_obd_timestamp, end_lng, end_lat, packets FROM trip_rows
