-- Latest non-null value of each identity and history column per zone.
WITH P AS (@build_risk_panel@)
SELECT adm_cd,
       arg_max(gu, date) FILTER (WHERE gu IS NOT NULL) AS gu,
       arg_max(dong_label, date) FILTER (WHERE dong_label IS NOT NULL) AS dong_label,
       arg_max(gu_code, date) FILTER (WHERE gu_code IS NOT NULL) AS gu_code,
       arg_max(hist_flood_cnt_prior, date) FILTER (WHERE hist_flood_cnt_prior IS NOT NULL) AS hist_flood_cnt_prior,
       arg_max(hist_flood_rate_prior, date) FILTER (WHERE hist_flood_rate_prior IS NOT NULL) AS hist_flood_rate_prior,
       arg_max(days_since_last_flood, date) FILTER (WHERE days_since_last_flood IS NOT NULL) AS days_since_last_flood,
       arg_max(prev_year_same_month_cnt, date) FILTER (WHERE prev_year_same_month_cnt IS NOT NULL) AS prev_year_same_month_cnt,
       arg_max(prev_year_same_week_cnt, date) FILTER (WHERE prev_year_same_week_cnt IS NOT NULL) AS prev_year_same_week_cnt,
       arg_max(neighbor_gu_flood_prior, date) FILTER (WHERE neighbor_gu_flood_prior IS NOT NULL) AS neighbor_gu_flood_prior
FROM P GROUP BY adm_cd
