-- Per-base depth by brute force (every aligned base), folded into runs of equal depth.
WITH rec AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT DISTINCT * FROM alignments WHERE (flag & 1796) = 0 AND cigar IS NOT NULL AND pos IS NOT NULL)
),
ops AS (
  SELECT sample_id,
         CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
         pos, rid,
         unnest(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]')) AS op,
         generate_subscripts(regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]'), 1) AS k
  FROM rec
),
placed AS (
  SELECT *, CAST(left(op, length(op) - 1) AS BIGINT) AS n, right(op, 1) AS c FROM ops
),
offs AS (
  SELECT *, pos - 1 + coalesce(sum(CASE WHEN c IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
         OVER (PARTITION BY rid ORDER BY k
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM placed
),
bases AS (
  SELECT sample_id, chrom, unnest(range(CAST(s AS BIGINT), CAST(s + n AS BIGINT))) AS p FROM offs WHERE c IN ('M', '=', 'X')
),
d AS (SELECT sample_id, chrom, p, count(*) AS depth FROM bases GROUP BY ALL),
g AS (
  SELECT *, p - row_number() OVER (PARTITION BY sample_id, chrom, depth ORDER BY p) AS grp FROM d
)
SELECT sample_id, chrom, min(p) AS start, max(p) + 1 AS stop, CAST(depth AS INTEGER) AS depth
FROM g GROUP BY sample_id, chrom, depth, grp
