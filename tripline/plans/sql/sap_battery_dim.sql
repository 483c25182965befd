SELECT substr(sap_code_flag, 1, 1) AS flag, arg_max(coalesce(battery_pkg_capacity, 0.0), id) AS pkg_capacity,
       arg_max(coalesce(battery_cell_capacity, 0.0), id) AS cell_capacity
FROM battery_standards WHERE sap_code_flag IS NOT NULL AND sap_code_flag <> '' GROUP BY 1
