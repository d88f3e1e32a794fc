-- Positive zone-days with record count, deepest depth and sorted distinct buckets.
WITH R AS (@clean_flood_records@)
SELECT adm_cd, date, count(*) AS records, max(depth_m) AS max_depth_m, list_sort(list_distinct(list(btype))) AS btypes
FROM R GROUP BY adm_cd, date
