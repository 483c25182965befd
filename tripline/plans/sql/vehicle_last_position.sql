WITH {{decoded}}, {{accepted}}
SELECT vin, max(seq) AS last_seq, arg_max(obd_time, seq) AS obd_time, arg_max_null(lng, seq) AS lng,
  arg_max_null(lat, seq) AS lat,
  arg_max(obd_time, CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN seq END) AS known_obd_time,
  arg_max(lng, CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN seq END) AS known_lng,
  arg_max(lat, CASE WHEN lng IS NOT NULL AND lat IS NOT NULL THEN seq END) AS known_lat
FROM running GROUP BY vin
