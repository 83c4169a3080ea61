-- Distinct alignment records fit for calling.
SELECT source, sample_id, qname, flag,
       CASE WHEN regexp_replace(rname, '^chr', '') = 'M' THEN 'MT' ELSE regexp_replace(rname, '^chr', '') END AS chrom,
       pos, mapq, cigar
FROM (SELECT DISTINCT * FROM alignments)
WHERE (flag & 772) = 0 AND cigar IS NOT NULL AND mapq >= 30
