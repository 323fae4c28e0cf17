-- Years of regional consumption, department consumption and department production.
SELECT annee FROM conso_region UNION SELECT annee FROM conso_dept UNION SELECT annee FROM prod_elec_dept
