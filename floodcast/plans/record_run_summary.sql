-- Clean record counts and span per folder year.
WITH R AS (@clean_flood_records@)
SELECT src_year, count(*) AS records, count(DISTINCT adm_cd) AS zones, count(DISTINCT gu) AS districts,
       min(date) AS first_date, max(date) AS last_date, count(*) FILTER (WHERE year(date) <> src_year) AS other_year
FROM R GROUP BY src_year
