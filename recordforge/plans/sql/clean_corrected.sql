-- include: corrected
SELECT * FROM corrected
