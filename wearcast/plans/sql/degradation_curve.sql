-- Mean of every live sensor per capped remaining-life value.
WITH l AS (
  SELECT *, least(max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles, 120) AS RUL
  FROM engine_runs
), cells AS (
  UNPIVOT (SELECT RUL, T2, T24, T30, T50, P2, P15, P30, Nf, Nc, epr, Ps30, phi, NRf, NRc, BPR, farB,
                  htBleed, Nf_dmd, PCNfR_dmd, W31, W32 FROM l)
  ON T2, T24, T30, T50, P2, P15, P30, Nf, Nc, epr, Ps30, phi, NRf, NRc, BPR, farB, htBleed, Nf_dmd,
     PCNfR_dmd, W31, W32
  INTO NAME sensor VALUE value
), present AS (
  SELECT RUL, sensor, value FROM cells WHERE NOT isnan(value)
), live AS (
  SELECT sensor FROM present GROUP BY sensor HAVING count(DISTINCT value) > 1
)
SELECT RUL, sensor, count(*) AS n_values, avg(value) AS mean_value
FROM present WHERE sensor IN (SELECT sensor FROM live)
GROUP BY RUL, sensor
