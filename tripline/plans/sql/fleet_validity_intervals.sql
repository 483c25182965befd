WITH ch AS (SELECT DISTINCT ON (change_id) * FROM truck_changes),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to FROM ch)
SELECT change_id, id, vin, company_id, team_id, deleted, changed_at AS valid_from, valid_to FROM v WHERE op <> 'delete'
