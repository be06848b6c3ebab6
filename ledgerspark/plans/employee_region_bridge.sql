SELECT DISTINCT et.employee_id, r.region_id, r.region_name
FROM employee_territories et
JOIN territories t ON t.territory_id = et.territory_id
JOIN regions r ON r.region_id = t.region_id
