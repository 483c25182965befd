WITH {{decoded}}, {{accepted}}
SELECT vin, CAST(sum(CASE WHEN coalesce(obd_time < pmax, false) THEN 0 ELSE 1 END) AS BIGINT) AS accepted,
  CAST(sum(CASE WHEN coalesce(obd_time < pmax, false) THEN 1 ELSE 0 END) AS BIGINT) AS late,
  max(CASE WHEN obd_time < pmax THEN pmax - obd_time END) AS max_lateness_ms
FROM marked GROUP BY vin
