-- Per-sample rank of alignment records by contig (1-22, X, Y, MT, others by name), position, name and flag.
WITH r AS (SELECT DISTINCT * FROM alignments),
c AS (
  SELECT sample_id,
         CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
         pos, qname, flag
  FROM r
)
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY
         chrom IS NULL OR pos IS NULL,
         CASE WHEN chrom IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22')
              THEN CAST(chrom AS INTEGER) WHEN chrom = 'X' THEN 23 WHEN chrom = 'Y' THEN 24 WHEN chrom = 'MT' THEN 25 ELSE 26 END,
         CAST(chrom AS BLOB), pos, CAST(qname AS BLOB), flag) AS rank,
       chrom, pos, qname, flag
FROM c
