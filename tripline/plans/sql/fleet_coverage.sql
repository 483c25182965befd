WITH {{decoded}}, {{accepted}}
SELECT 'silent_truck' AS kind, vin, CAST(0 AS BIGINT) AS packets FROM fleet WHERE vin NOT IN (SELECT vin FROM decoded)
UNION ALL
SELECT 'unknown_vin' AS kind, vin, count(*) AS packets FROM decoded WHERE vin NOT IN (SELECT vin FROM fleet) GROUP BY vin
