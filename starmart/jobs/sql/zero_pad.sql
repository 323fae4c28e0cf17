-- Department codes left-padded with '0' to two characters; longer codes unchanged.
SELECT code_text,
       CASE WHEN length(code_text) < 2 THEN lpad(code_text, 2, '0') ELSE code_text END AS code_departement
FROM (SELECT DISTINCT code_insee_departement AS code_text FROM biomethane_sites)
