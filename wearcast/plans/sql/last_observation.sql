-- Each service engine's latest non-missing value of every measurement.
WITH cells AS (
  UNPIVOT (SELECT unit_number, time_cycles, COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at))
           FROM service_cycles)
  ON COLUMNS(* EXCLUDE (unit_number, time_cycles)) INTO NAME m VALUE v
), latest AS (
  SELECT unit_number, m, arg_max(v, time_cycles) AS v FROM cells WHERE NOT isnan(v) GROUP BY unit_number, m
), wide AS (
  PIVOT latest ON m IN ('setting_1', 'setting_2', 'setting_3', 'T2', 'T24', 'T30', 'T50', 'P2', 'P15', 'P30',
                        'Nf', 'Nc', 'epr', 'Ps30', 'phi', 'NRf', 'NRc', 'BPR', 'farB', 'htBleed', 'Nf_dmd',
                        'PCNfR_dmd', 'W31', 'W32')
  USING first(v) GROUP BY unit_number
)
SELECT u.unit_number, u.last_cycle, setting_1, setting_2, setting_3, T2, T24, T30, T50, P2, P15, P30, Nf, Nc,
       epr, Ps30, phi, NRf, NRc, BPR, farB, htBleed, Nf_dmd, PCNfR_dmd, W31, W32
FROM (SELECT unit_number, max(time_cycles) AS last_cycle FROM service_cycles GROUP BY unit_number) u
LEFT JOIN wide ON u.unit_number = wide.unit_number
