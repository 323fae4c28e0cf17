-- Operator names that differ only by case or surrounding spaces.
WITH ops AS (
  SELECT operateur FROM conso_region UNION ALL SELECT operateur FROM conso_dept
), spellings AS (
  SELECT operateur, count(*) AS n FROM ops
  WHERE operateur IS NOT NULL AND operateur NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') GROUP BY operateur
)
SELECT lower(trim(operateur)) AS normalized_name, count(*) AS n_variants, list_sort(list(operateur)) AS variants,
       sum(n) AS n_rows
FROM spellings GROUP BY lower(trim(operateur)) HAVING count(*) >= 2
