-- Registry individuals that no call set names.
SELECT i.id, i.boid
FROM individuals i
WHERE NOT EXISTS (SELECT 1 FROM call_sets c WHERE c.individual_id = i.id)
