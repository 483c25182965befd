WITH {{decoded}}, {{accepted}}
SELECT vin, trip_start AS start_obd_timestamp, count(*) FILTER (lng IS NOT NULL AND lat IS NOT NULL) AS points,
       coalesce(list({'obd_time': obd_time, 'lng': lng, 'lat': lat, 'speed': speed} ORDER BY seq)
                FILTER (lng IS NOT NULL AND lat IS NOT NULL), []) AS track
FROM tripped GROUP BY vin, trip_start
