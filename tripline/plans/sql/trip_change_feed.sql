WITH {{decoded}}, {{accepted}},
emitted AS (
  SELECT vin, trip_start, seq, 0 AS gap, arrival_ms + i * 900000 AS emitted_ms, arrival_ms + i * 900000 AS stop, obd_time, run_mileage, run_max_speed, run_delay
  FROM (SELECT r.*, unnest(generate_series(1, CAST(floor((coalesce(next_arrival, run.as_of) - arrival_ms) / 900000) AS BIGINT))) AS i FROM running r, run)
  UNION ALL
  SELECT vin, trip_start, next_seq, 1, next_arrival, next_obd, obd_time, run_mileage, run_max_speed, run_delay FROM running WHERE next_new
),
placed AS (
  SELECT e.*, least(CAST(ceil(emitted_ms / 3600000) AS BIGINT) * 3600000, run.as_of) AS version_ms,
         row_number() OVER (PARTITION BY vin, trip_start ORDER BY emitted_ms, gap, seq) AS place
  FROM emitted e, run
),
states AS (
  SELECT vin, trip_start, version_ms, arg_max(stop, place) AS stop, arg_max(stop - obd_time, place) AS stop_time
  FROM placed GROUP BY vin, trip_start, version_ms
),
compared AS (
  SELECT *, lag(stop) OVER w AS stop_before, lag(stop_time) OVER w AS time_before FROM states WINDOW w AS (PARTITION BY vin, trip_start ORDER BY version_ms)
)
SELECT c.version_ms, c.vin, c.trip_start AS start_obd_timestamp, CASE WHEN stop_before IS NULL THEN 'insert' ELSE 'update' END AS change,
       p.obd_time AS end_obd_timestamp, p.run_mileage AS mileage, p.run_max_speed AS max_speed, p.run_delay AS delay_time,
       c.stop AS stop_obd_timestamp, c.stop_time
FROM compared c JOIN placed p ON p.vin = c.vin AND p.trip_start = c.trip_start AND p.place = 1
WHERE stop_before IS NULL OR stop_before <> c.stop OR time_before <> c.stop_time
