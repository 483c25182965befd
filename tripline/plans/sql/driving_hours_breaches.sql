WITH {{decoded}}, {{accepted}},
driven AS (SELECT vin, obd_time, lag(obd_time) OVER (PARTITION BY vin ORDER BY obd_time) AS before FROM members WHERE speed > 0),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR obd_time - before >= 1200000) OVER (PARTITION BY vin ORDER BY obd_time RANGE UNBOUNDED PRECEDING) AS stretch
  FROM driven
)
SELECT vin, min(obd_time) AS start_ms, max(obd_time) AS end_ms, max(obd_time) - min(obd_time) AS drive_ms
FROM numbered GROUP BY vin, stretch HAVING max(obd_time) - min(obd_time) > 14400000
