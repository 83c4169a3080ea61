-- Histogram and quartiles of insert sizes per sample: the quartile is the size of the pair at that rank.
WITH r AS (
  SELECT sample_id, CAST(abs(tlen) AS BIGINT) AS insert_size
  FROM (SELECT DISTINCT * FROM alignments) WHERE (flag & 64) <> 0 AND (flag & 2) <> 0 AND (flag & 2308) = 0 AND tlen <> 0
),
s AS (SELECT sample_id, list(insert_size ORDER BY insert_size) AS sizes FROM r GROUP BY sample_id)
SELECT r.sample_id, r.insert_size, count(*) AS pairs,
       any_value(sizes[CAST(ceil(len(sizes) * 0.25) AS BIGINT)]) AS q1,
       any_value(sizes[CAST(ceil(len(sizes) * 0.5) AS BIGINT)]) AS median,
       any_value(sizes[CAST(ceil(len(sizes) * 0.75) AS BIGINT)]) AS q3
FROM r JOIN s USING (sample_id) GROUP BY r.sample_id, r.insert_size
