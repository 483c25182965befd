SELECT vehicle_series AS series, arg_max(coalesce(fuel_tank_volume, 0.0), id) AS max_oil,
       arg_max(coalesce(urea_tank_volume, 0.0), id) AS max_urea
FROM series_standards GROUP BY vehicle_series
