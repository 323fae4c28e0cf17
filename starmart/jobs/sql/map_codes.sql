-- Energy-type names coded by exact match: electricity 100, gas 200, anything else -1.
SELECT filiere_text,
       CAST(CASE WHEN filiere_text = 'Electricité' THEN 100 WHEN filiere_text = 'Gaz' THEN 200 ELSE -1 END AS BIGINT)
           AS id_filiere
FROM (SELECT DISTINCT filiere AS filiere_text FROM conso_region)
