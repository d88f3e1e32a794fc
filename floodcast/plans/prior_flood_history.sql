-- Earlier records of the zone and days since the last one, per panel row.
WITH P AS (@build_risk_panel@)
SELECT adm_cd, date, hist_flood_cnt_prior, days_since_last_flood FROM P
