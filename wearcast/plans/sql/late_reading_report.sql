-- Per service engine: readings that arrived after a higher cycle, and the worst delay in seconds.
WITH r AS (
  SELECT unit_number, time_cycles, min(received_at) AS arrival FROM service_cycles GROUP BY ALL
), a AS (
  SELECT *, min(arrival) OVER (PARTITION BY unit_number ORDER BY time_cycles DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after
  FROM r
)
SELECT unit_number, count(*) AS readings, count_if(after < arrival) AS late_readings,
       max(CASE WHEN after < arrival THEN (epoch_us(arrival) - epoch_us(after)) / 1e6 END) AS max_lateness_seconds
FROM a GROUP BY unit_number
