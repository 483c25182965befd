WITH {{decoded}}
SELECT series, count(*) AS packets, count(DISTINCT vin) AS vins
FROM decoded WHERE series NOT IN (SELECT vehicle_series FROM series_standards)
GROUP BY series
