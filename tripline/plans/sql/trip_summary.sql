WITH {{decoded}}, {{accepted}}
SELECT vin, start_obd_timestamp, end_obd_timestamp, mileage, max_speed, delay_time,
       end_obd_timestamp - start_obd_timestamp AS run_time
FROM trip_rows
