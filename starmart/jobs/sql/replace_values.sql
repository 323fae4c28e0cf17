-- Industry labels with the placeholder '0' recoded by whole-value match.
SELECT label_text, CASE WHEN label_text = '0' THEN 'UNKNOWN_SECTOR' ELSE label_text END AS label
FROM (SELECT DISTINCT libelle_secteur_naf2 AS label_text FROM conso_region)
