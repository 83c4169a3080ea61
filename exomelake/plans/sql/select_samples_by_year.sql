-- Distinct valid registered sample IDs of 2016.
SELECT DISTINCT upper(trim(boid)) AS sample_id
FROM individuals
WHERE regexp_full_match(upper(trim(boid)), 'BO[0-9]{7}') AND substr(upper(trim(boid)), 3, 2) = '16'
