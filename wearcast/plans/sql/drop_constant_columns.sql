-- Service telemetry without the training constants (NaN read as NULL).
SELECT unit_number, time_cycles, CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END AS setting_1, CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END AS setting_2, CASE WHEN isnan(T24) THEN NULL ELSE T24 END AS T24, CASE WHEN isnan(T30) THEN NULL ELSE T30 END AS T30, CASE WHEN isnan(T50) THEN NULL ELSE T50 END AS T50, CASE WHEN isnan(P15) THEN NULL ELSE P15 END AS P15, CASE WHEN isnan(P30) THEN NULL ELSE P30 END AS P30, CASE WHEN isnan(Nf) THEN NULL ELSE Nf END AS Nf, CASE WHEN isnan(Nc) THEN NULL ELSE Nc END AS Nc, CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END AS Ps30, CASE WHEN isnan(phi) THEN NULL ELSE phi END AS phi, CASE WHEN isnan(NRf) THEN NULL ELSE NRf END AS NRf, CASE WHEN isnan(NRc) THEN NULL ELSE NRc END AS NRc, CASE WHEN isnan(BPR) THEN NULL ELSE BPR END AS BPR, CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END AS htBleed, CASE WHEN isnan(W31) THEN NULL ELSE W31 END AS W31, CASE WHEN isnan(W32) THEN NULL ELSE W32 END AS W32, received_at
FROM service_cycles
