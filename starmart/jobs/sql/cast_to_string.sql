-- Integer region codes of department consumption beside their text form.
SELECT DISTINCT code_region, CAST(code_region AS VARCHAR) AS code_region_text FROM conso_dept
