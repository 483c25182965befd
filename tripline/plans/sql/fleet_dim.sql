SELECT vin, arg_max(id, id) AS truck_id, arg_max(coalesce(company_id, 0), id) AS company_id,
       arg_max(team_id, id) AS team_id
FROM trucks WHERE deleted = false AND coalesce(team_id, 0) <> 0 GROUP BY vin
