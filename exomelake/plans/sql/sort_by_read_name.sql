-- Per-sample rank of alignment records by read name (bytes), mate number, flag, contig and position.
WITH r AS (SELECT DISTINCT * FROM alignments),
c AS (SELECT sample_id, qname, flag, regexp_replace(rname, '^chr', '') AS chrom, pos FROM r)
SELECT sample_id,
       row_number() OVER (PARTITION BY sample_id ORDER BY
         CAST(qname AS BLOB),
         CASE WHEN (flag & 64) <> 0 THEN 1 WHEN (flag & 128) <> 0 THEN 2 ELSE 0 END,
         flag, CAST(chrom AS BLOB) NULLS LAST, pos NULLS LAST) AS rank,
       qname, flag, chrom, pos
FROM c
