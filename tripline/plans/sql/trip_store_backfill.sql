WITH {{decoded}}, {{accepted}}, {{rebuilt}},
trips AS (
  SELECT *, lead(start_obd_timestamp) OVER (PARTITION BY vin ORDER BY start_obd_timestamp) AS stop_at FROM rebuilt
)
SELECT s.id AS stored_id, s.vin, s.start_obd_timestamp,
       CASE WHEN t.vin IS NULL THEN s.end_obd_timestamp ELSE t.end_obd_timestamp END AS end_obd_timestamp,
       CASE WHEN t.vin IS NULL THEN s.mileage ELSE t.mileage END AS mileage, CASE WHEN t.vin IS NULL THEN s.max_speed ELSE t.max_speed END AS max_speed,
       CASE WHEN t.vin IS NULL THEN s.delay_time ELSE t.delay_time END AS delay_time, CASE WHEN t.vin IS NULL THEN s.run_time ELSE t.run_time END AS run_time,
       CASE WHEN t.vin IS NULL THEN s.stop_obd_timestamp ELSE t.stop_at END AS stop_obd_timestamp,
       CASE WHEN t.vin IS NULL THEN s.stop_time ELSE t.stop_at - t.end_obd_timestamp END AS stop_time,
       CASE WHEN t.vin IS NULL AND o.hit THEN true ELSE s.deleted END AS deleted,
       CASE WHEN t.vin IS NOT NULL THEN 'replaced' WHEN o.hit THEN 'deleted' ELSE 'kept' END AS action
FROM trip_store s LEFT JOIN trips t ON s.vin = t.vin AND s.start_obd_timestamp = t.start_obd_timestamp
LEFT JOIN LATERAL (
  SELECT count(*) > 0 AS hit FROM trips r
  WHERE r.vin = s.vin AND s.start_obd_timestamp <= r.end_obd_timestamp AND s.end_obd_timestamp >= r.start_obd_timestamp
) o ON true
UNION ALL
SELECT NULL, vin, start_obd_timestamp, end_obd_timestamp, mileage, max_speed, delay_time, run_time, stop_at, stop_at - end_obd_timestamp, false, 'inserted'
FROM trips t WHERE NOT EXISTS (SELECT 1 FROM trip_store s WHERE s.vin = t.vin AND s.start_obd_timestamp = t.start_obd_timestamp)
