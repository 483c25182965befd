WITH {{decoded}}, {{accepted}}
SELECT seq, system_time, vin, obd_time, series, mileage, oil, power, urea, speed, lng, lat FROM members
