-- Total consumption statistics of department lines per department and year.
WITH s AS (
  SELECT CASE WHEN code_departement IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE code_departement END AS code_departement, annee,
         CASE WHEN isnan(consototale) THEN NULL ELSE consototale END AS consototale
  FROM conso_dept
)
SELECT code_departement, annee, count(*) AS lines, avg(consototale) AS avg_consototale,
       min(consototale) AS min_consototale, max(consototale) AS max_consototale
FROM s WHERE code_departement IS NOT NULL AND annee IS NOT NULL
GROUP BY code_departement, annee
