-- Every service reading of the traced engines.
SELECT * FROM service_cycles WHERE unit_number IN (300000024, 300000031)
