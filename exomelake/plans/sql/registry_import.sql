-- Registry rows with normalised IDs, validity, call-set counts and double registration.
WITH p AS (
  SELECT id, boid,
         CASE WHEN regexp_full_match(upper(trim(boid)), 'BO[0-9]{7}') THEN upper(trim(boid)) END AS sample_id
  FROM individuals
)
SELECT p.id, p.boid, p.sample_id, p.sample_id IS NOT NULL AS valid,
       (SELECT count(*) FROM call_sets c WHERE c.individual_id = p.id) AS call_set_count,
       coalesce((SELECT count(*) FROM p q WHERE q.sample_id = p.sample_id) > 1, false) AS duplicate
FROM p
