-- Lenient region-code coercion: plain decimals truncate toward zero; anything else is 0.
SELECT code_region_text,
       CASE WHEN code_region_text IS NULL OR code_region_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0
            WHEN regexp_full_match(code_region_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                 THEN CAST(trunc(CAST(trim(code_region_text) AS DECIMAL(38, 10))) AS BIGINT)
            ELSE 0 END AS code_region
FROM (SELECT DISTINCT code_region AS code_region_text FROM conso_region)
