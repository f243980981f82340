-- Each service engine's last cycle and the failure cycle its truth implies.
SELECT u.unit_number, u.last_cycle, t.RUL, u.last_cycle + t.RUL AS failure_cycle
FROM (SELECT unit_number, max(time_cycles) AS last_cycle FROM service_cycles GROUP BY unit_number) u
LEFT JOIN rul_truth t ON u.unit_number = t.unit_number
