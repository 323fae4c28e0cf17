-- Date texts 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD' as calendar dates.
SELECT date_text,
       CASE length(date_text)
            WHEN 4 THEN CAST(date_text || '-01-01' AS DATE)
            WHEN 7 THEN CAST(date_text || '-01' AS DATE)
            WHEN 10 THEN CAST(date_text AS DATE) END AS date
FROM (SELECT DISTINCT date AS date_text FROM gas_month_dept)
