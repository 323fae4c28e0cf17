-- The biomethane extract without its sixteen site columns.
SELECT row_no, code_insee_departement, annee, quantite_annuelle_injectee_en_mwh FROM biomethane_sites
