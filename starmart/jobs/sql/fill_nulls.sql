-- Regional codes with typed sentinels in place of NULL (after missing tokens became NULL).
SELECT row_no,
       CASE WHEN filiere IS NULL OR filiere IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'Unknown' ELSE filiere END AS filiere,
       CASE WHEN code_categorie_consommation IS NULL OR code_categorie_consommation IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN '-1'
            ELSE code_categorie_consommation END AS code_categorie_consommation,
       coalesce(code_naf, -1) AS code_naf,
       CASE WHEN code_region IS NULL OR code_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 0
            WHEN regexp_full_match(code_region, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                 THEN CAST(trunc(CAST(trim(code_region) AS DECIMAL(38, 10))) AS BIGINT)
            ELSE 0 END AS code_region
FROM conso_region
