-- Read pairs from primary alignment records, reverse-strand reads turned back to sequencing orientation.
WITH r AS (SELECT DISTINCT * FROM alignments WHERE (flag & 2304) = 0),
o AS (
  SELECT sample_id, qname, flag,
         CASE WHEN (flag & 16) <> 0 THEN reverse(translate(seq, 'ACGT', 'TGCA')) ELSE seq END AS b,
         CASE WHEN (flag & 16) <> 0 THEN reverse(qual) ELSE qual END AS q
  FROM r
),
g AS (
  SELECT sample_id, qname,
         count(*) FILTER (WHERE (flag & 64) <> 0) AS n1, count(*) FILTER (WHERE (flag & 128) <> 0) AS n2,
         any_value(b) FILTER (WHERE (flag & 64) <> 0) AS b1, any_value(q) FILTER (WHERE (flag & 64) <> 0) AS q1,
         any_value(b) FILTER (WHERE (flag & 128) <> 0) AS b2, any_value(q) FILTER (WHERE (flag & 128) <> 0) AS q2
  FROM o GROUP BY sample_id, qname
)
SELECT sample_id, qname AS read_name,
       CASE WHEN n1 > 1 OR n2 > 1 THEN NULL ELSE b1 END AS bases1,
       CASE WHEN n1 > 1 OR n2 > 1 THEN NULL ELSE q1 END AS quals1,
       CASE WHEN n1 > 1 OR n2 > 1 THEN NULL ELSE b2 END AS bases2,
       CASE WHEN n1 > 1 OR n2 > 1 THEN NULL ELSE q2 END AS quals2,
       CASE WHEN n1 > 1 OR n2 > 1 THEN 'ambiguous' WHEN n1 = 1 AND n2 = 1 THEN 'paired' ELSE 'orphan' END AS status
FROM g
