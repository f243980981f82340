-- The ten longest-lived training engines, ties by unit number.
WITH life AS (
  SELECT unit_number, max(time_cycles) AS max_cycle FROM engine_runs GROUP BY unit_number
)
SELECT CAST(row_number() OVER (ORDER BY max_cycle DESC, unit_number) AS INTEGER) AS rank, unit_number, max_cycle
FROM life
QUALIFY rank <= 10
