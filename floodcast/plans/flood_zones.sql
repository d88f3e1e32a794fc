-- Zone universe over the clean records: district and label of the first record carrying them.
WITH R AS (@clean_flood_records@)
SELECT adm_cd,
       arg_min(gu, trace_id) FILTER (WHERE gu IS NOT NULL) AS gu,
       arg_min(dong_label, trace_id) FILTER (WHERE dong_label IS NOT NULL) AS dong_label,
       adm_cd // 100000 AS gu_code, count(*) AS records, min(date) AS first_date, max(date) AS last_date
FROM R GROUP BY adm_cd
