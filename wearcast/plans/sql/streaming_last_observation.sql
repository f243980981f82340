-- Per service engine, the reading of its highest cycle and that reading's earliest arrival.
SELECT * EXCLUDE (rn)
FROM (
  SELECT unit_number, time_cycles, COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)), received_at,
         row_number() OVER (PARTITION BY unit_number ORDER BY time_cycles DESC, received_at) AS rn
  FROM service_cycles
)
WHERE rn = 1
