-- True remaining life of each service engine, by key.
SELECT u.unit_number, t.RUL
FROM (SELECT DISTINCT unit_number FROM service_cycles) u
LEFT JOIN rul_truth t ON u.unit_number = t.unit_number
