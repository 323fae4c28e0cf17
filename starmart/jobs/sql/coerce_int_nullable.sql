-- Strict region-code coercion: whole numbers only; fractions, junk and missing values are NULL.
SELECT code_region_text,
       CASE WHEN code_region_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
            WHEN regexp_full_match(code_region_text, '\s*([+-]?[0-9]+)(\.0*)?\s*')
                 THEN CAST(regexp_extract(code_region_text, '^\s*([+-]?[0-9]+)', 1) AS BIGINT)
            END AS code_region
FROM (SELECT DISTINCT code_region AS code_region_text FROM conso_region)
