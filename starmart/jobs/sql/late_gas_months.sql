-- Lines of the monthly gas indicators whose month is older than a month seen on an earlier line.
SELECT 'gas_month_dept' AS source, row_no, month, latest_before FROM (
  SELECT row_no, month, max(month) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (
    SELECT row_no, max(CAST(date_trunc('month', CAST(CASE WHEN length(d) = 4 THEN d || '-01-01' WHEN length(d) = 7 THEN d || '-01' ELSE d END AS DATE)) AS DATE)) AS month
    FROM (SELECT row_no, CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS d FROM gas_month_dept)
    GROUP BY row_no
  )
) WHERE month < latest_before
UNION ALL
SELECT 'gas_month_region' AS source, row_no, month, latest_before FROM (
  SELECT row_no, month, max(month) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (
    SELECT row_no, max(CAST(date_trunc('month', CAST(CASE WHEN length(d) = 4 THEN d || '-01-01' WHEN length(d) = 7 THEN d || '-01' ELSE d END AS DATE)) AS DATE)) AS month
    FROM (SELECT row_no, CASE WHEN date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA', '<NA>', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE date END AS d FROM gas_month_region)
    GROUP BY row_no
  )
) WHERE month < latest_before
