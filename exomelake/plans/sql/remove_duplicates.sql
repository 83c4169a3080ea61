-- PCR duplicate pairs: per library and pair of (chrom, unclipped 5' end, strand), all but the best-quality pair.
WITH c AS (SELECT DISTINCT * FROM alignments WHERE (flag & 1) <> 0 AND (flag & 2316) = 0),
pairs AS (
  SELECT sample_id, qname FROM c GROUP BY sample_id, qname
  HAVING count(*) FILTER (WHERE (flag & 64) <> 0) = 1 AND count(*) FILTER (WHERE (flag & 128) <> 0) = 1
),
mates AS (
  SELECT c.sample_id, c.qname, regexp_replace(c.rname, '^chr', '') AS chrom, (c.flag & 16) <> 0 AS rev,
         CASE WHEN (c.flag & 16) = 0
              THEN c.pos - coalesce(TRY_CAST(regexp_extract(c.cigar, '^([0-9]+)S', 1) AS BIGINT), 0)
              ELSE c.pos - 1
                   + coalesce(list_sum(list_transform(
                       list_filter(regexp_extract_all(c.cigar, '[0-9]+[MIDNSHP=X]'), lambda o: right(o, 1) IN ('M', 'D', 'N', '=', 'X')),
                       lambda o: CAST(left(o, length(o) - 1) AS BIGINT))), 0)
                   + coalesce(TRY_CAST(regexp_extract(c.cigar, '([0-9]+)S$', 1) AS BIGINT), 0) END AS five,
         coalesce(list_sum(list_filter(list_transform(string_split(coalesce(c.qual, ''), ''), lambda ch: ascii(ch) - 33),
                                       lambda q: q >= 15)), 0) AS q
  FROM c JOIN pairs p ON p.sample_id = c.sample_id AND p.qname = c.qname
  WHERE (c.flag & 64) <> 0 OR (c.flag & 128) <> 0
),
sig AS (
  SELECT sample_id, qname,
         min(chrom || ':' || five || ':' || rev) || '|' || max(chrom || ':' || five || ':' || rev) AS signature,
         sum(q) AS score
  FROM mates GROUP BY sample_id, qname
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, signature ORDER BY score DESC, qname) AS r FROM sig
)
SELECT sample_id, qname, r > 1 AS duplicate FROM ranked
