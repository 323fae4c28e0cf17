-- Dense 0-based ids for industry codes in the order of their first row.
SELECT code_naf, CAST(row_number() OVER (ORDER BY first_row, code_naf NULLS LAST) - 1 AS BIGINT) AS naf_id
FROM (SELECT code_naf, min(row_no) AS first_row FROM conso_region GROUP BY code_naf)
