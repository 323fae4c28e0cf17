-- Consumption per delivery point of every regional row; 0 where pdl is 0.
SELECT row_no,
       CASE WHEN isnan(conso) THEN NULL ELSE conso END AS conso,
       pdl,
       CASE WHEN pdl = 0 THEN 0.0
            WHEN isnan(conso) THEN NULL
            ELSE conso / pdl END AS ratio
FROM conso_region
