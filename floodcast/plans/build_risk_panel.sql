-- The zone x candidate-day panel stated directly: correlated counts over the clean
-- records for every history feature (records strictly before the row date).
WITH W AS (@daily_rain_features@),
R AS (@clean_flood_records@),
zones AS (
    SELECT adm_cd,
           arg_min(gu, trace_id) FILTER (WHERE gu IS NOT NULL) AS gu,
           arg_min(dong_label, trace_id) FILTER (WHERE dong_label IS NOT NULL) AS dong_label,
           adm_cd // 100000 AS gu_code
    FROM R GROUP BY adm_cd
),
cand AS (SELECT gu, date FROM W WHERE rain_day >= 1.0 UNION SELECT gu, date FROM R),
p AS (SELECT z.adm_cd, z.gu, z.dong_label, z.gu_code, c.date FROM zones z JOIN cand c ON z.gu = c.gu),
h AS (
    SELECT p.*,
           W.rain_day, W.rain_max10, W.rain_max60, W.rain_1d, W.rain_3d, W.rain_7d, W.rain_14d, W.rain_30d, W.rain_ante7,
           CASE WHEN EXISTS (SELECT 1 FROM R WHERE R.adm_cd = p.adm_cd AND R.date = p.date) THEN 1 ELSE 0 END AS y,
           (SELECT count(*) FROM R WHERE R.adm_cd = p.adm_cd AND R.date < p.date) AS hist_flood_cnt_prior,
           coalesce((SELECT CAST(datediff('day', max(R.date), p.date) AS INTEGER) FROM R
                     WHERE R.adm_cd = p.adm_cd AND R.date < p.date), -1) AS days_since_last_flood,
           (SELECT count(*) FROM R WHERE R.adm_cd = p.adm_cd AND year(R.date) = year(p.date) - 1
                                     AND month(R.date) = month(p.date)) AS prev_year_same_month_cnt,
           (SELECT count(*) FROM R WHERE R.adm_cd = p.adm_cd AND isoyear(R.date) = isoyear(p.date) - 1
                                     AND week(R.date) = week(p.date)) AS prev_year_same_week_cnt,
           (SELECT count(*) FROM p p2 WHERE p2.adm_cd = p.adm_cd AND p2.date < p.date) AS prior_rows,
           (SELECT count(*) FROM R WHERE R.gu = p.gu AND R.date < p.date) AS gu_prior,
           (SELECT count(*) FROM zones z2 WHERE z2.gu = p.gu) AS zones_in_gu
    FROM p LEFT JOIN W ON p.gu = W.gu AND p.date = W.date
)
SELECT adm_cd, gu, dong_label, gu_code, date,
       rain_day, rain_max10, rain_max60, rain_1d, rain_3d, rain_7d, rain_14d, rain_30d, rain_ante7,
       y, hist_flood_cnt_prior, days_since_last_flood, prev_year_same_month_cnt, prev_year_same_week_cnt,
       CASE WHEN prior_rows = 0 THEN 0.0 ELSE hist_flood_cnt_prior / prior_rows END AS hist_flood_rate_prior,
       (gu_prior - hist_flood_cnt_prior) / zones_in_gu AS neighbor_gu_flood_prior
FROM h
