WITH u AS (SELECT DISTINCT ON (seq) * FROM telemetry_packets)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies, vin, pkg_ts, event_code,
  min(system_time) AS first_arrival, max(system_time) AS last_arrival
FROM u GROUP BY event_code, pkg_ts, veh_series, vin, data HAVING count(*) >= 2
