-- Department consumption lines delivered more than once.
SELECT row_no, count(*) AS copies FROM conso_dept GROUP BY row_no HAVING count(*) >= 2
