-- Biomethane rows with the department code under its star name.
SELECT row_no, annee, code_insee_departement AS code_departement FROM biomethane_sites
