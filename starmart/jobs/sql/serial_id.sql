-- Register of all consumption lines: regional lines 1..n by line, department lines continuing.
SELECT 'region' AS source, row_no, CAST(row_number() OVER (ORDER BY row_no) AS BIGINT) AS id FROM conso_region
UNION ALL
SELECT 'department' AS source, row_no,
       CAST((SELECT count(*) FROM conso_region) + row_number() OVER (ORDER BY row_no) AS BIGINT) AS id
FROM conso_dept
