-- Gas indicator rows with the date replaced by its calendar year, geometry dropped.
SELECT row_no, code_officiel_departement, nom_officiel_departement, code_officiel_region,
       CASE WHEN isnan(igrm) THEN NULL ELSE igrm END AS igrm,
       CASE WHEN isnan(production_biomethane_gwh) THEN NULL ELSE production_biomethane_gwh END AS production_biomethane_gwh,
       CASE WHEN isnan(consommation_gaz_gwh) THEN NULL ELSE consommation_gaz_gwh END AS consommation_gaz_gwh,
       CAST(CAST(substr(date, 1, 4) AS INTEGER) AS INTEGER) AS date_annee
FROM gas_month_dept
