-- Clean flood records: NFC and trimmed texts, digit codes, strict yyyyMMdd dates,
-- years 2023-2024, district-prefix repair by the modal well-formed prefix, building bucket, dong label.
WITH t AS (
    SELECT trace_id, src_year,
           trim(nfc_normalize(adm_cd)) AS code_txt, trim(nfc_normalize(gu_nam)) AS gu,
           trim(nfc_normalize(f_sat_ymd)) AS date_txt, trim(nfc_normalize(f_shim)) AS shim,
           trim(nfc_normalize(f_avr_hgt)) AS hgt, trim(nfc_normalize(type)) AS typ,
           trim(nfc_normalize(f_zone_nm)) AS zone_text
    FROM trace_records
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(code_txt, '[0-9]{1,18}') THEN CAST(code_txt AS BIGINT) END AS code,
           CASE WHEN regexp_full_match(date_txt, '[0-9]{8}') THEN CAST(try_strptime(date_txt, '%Y%m%d') AS DATE) END AS date
    FROM t
), valid AS (
    SELECT * FROM p WHERE code IS NOT NULL AND date IS NOT NULL AND year(date) BETWEEN 2023 AND 2024
), pre AS (
    SELECT gu, code // 100000 AS prefix, count(*) AS n FROM valid
    WHERE (code // 100000) // 1000 = 11 GROUP BY 1, 2
), canon AS (
    SELECT gu, prefix FROM (
        SELECT gu, prefix, row_number() OVER (PARTITION BY gu ORDER BY n DESC, prefix ASC) AS rn FROM pre
    ) WHERE rn = 1
)
SELECT v.trace_id,
       CASE WHEN c.prefix IS NULL THEN v.code ELSE c.prefix * 100000 + v.code % 100000 END AS adm_cd,
       v.gu, v.date,
       CASE WHEN regexp_full_match(v.shim, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v.shim AS DOUBLE) END AS depth_m,
       CASE WHEN regexp_full_match(v.hgt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v.hgt AS DOUBLE) END AS elev_pt,
       CASE WHEN v.typ = '' THEN 'unknown'
            WHEN contains(v.typ, '주택') OR contains(v.typ, '아파트') OR contains(v.typ, '빌라') THEN 'residential'
            WHEN contains(v.typ, '상가') OR contains(v.typ, '건물') OR contains(v.typ, '시설') THEN 'commercial'
            WHEN contains(v.typ, '공장') THEN 'industrial'
            WHEN contains(v.typ, '도로') THEN 'road'
            WHEN contains(v.typ, '지하') THEN 'underground'
            ELSE 'other' END AS btype,
       v.zone_text, v.src_year,
       nullif(regexp_extract(v.zone_text, '([가-힣]+[0-9]?동)', 1), '') AS dong_label
FROM valid v LEFT JOIN canon c ON v.gu = c.gu
