-- FORMAT keys zipped with first-sample values as a map, plus typed GT, AD, DP and AO.
WITH r AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM vcf_lines
  WHERE ends_with(source, '.extract_consensus.vcf') AND NOT starts_with(line, '#')
),
k AS (SELECT source, line_no, string_split(f[9], ':') AS keys, string_split(f[10], ':') AS vals FROM r WHERE len(f) >= 10),
m AS (
  SELECT source, line_no, keys,
         list_transform(generate_series(1, len(keys)),
                        lambda i: CASE WHEN i <= len(vals) AND vals[i] <> '.' THEN vals[i] END) AS v
  FROM k
),
g AS (
  SELECT source, line_no, keys, v,
         v[list_position(keys, 'GT')] AS gt, v[list_position(keys, 'AD')] AS ad_text,
         v[list_position(keys, 'DP')] AS dp_text, v[list_position(keys, 'AO')] AS ao_text
  FROM m
)
SELECT source, line_no, gt,
       list_transform(string_split(ad_text, ','),
                      lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS ad,
       CASE WHEN regexp_full_match(dp_text, '[+-]?[0-9]+') THEN TRY_CAST(dp_text AS INTEGER) END AS dp,
       list_transform(string_split(ao_text, ','),
                      lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS ao,
       map(keys, v) AS fields
FROM g
