-- Per session folder: recordings, blanks, other files, bytes and manifest entries.
WITH rec AS (
  SELECT path, file_size, regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'blank' AS is_blank,
         regexp_extract(path, '^(.*)/[^/]*$', 1) AS dir
  FROM scope_files
  WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.nd2' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '._')
), sess AS (
  SELECT CASE WHEN is_blank THEN regexp_extract(dir, '^(.*)/[^/]*$', 1) ELSE dir END AS folder,
         CAST(count(*) FILTER (WHERE NOT is_blank) AS INTEGER) AS n_raw,
         CAST(count(*) FILTER (WHERE is_blank) AS INTEGER) AS n_blank, CAST(sum(file_size) AS BIGINT) AS total_bytes
  FROM rec GROUP BY 1
), oth AS (
  SELECT CASE WHEN regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'blank'
              THEN regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '^(.*)/[^/]*$', 1)
              ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS folder, count(*) AS n
  FROM scope_files WHERE path NOT IN (SELECT path FROM rec) GROUP BY 1
), l AS (SELECT manifest_path, line_no, regexp_replace(line, '\s', '', 'g') AS cleaned FROM session_manifests),
h AS (SELECT *, CASE WHEN regexp_matches(cleaned, '^"[^"]+"') THEN regexp_extract(cleaned, '^"([^"]+)"', 1) END AS header FROM l),
s AS (
  SELECT *, last_value(header IGNORE NULLS) OVER w AS section FROM h
  WINDOW w AS (PARTITION BY manifest_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), kids AS (
  SELECT manifest_path, regexp_extract(cleaned, '^([^="]+)="([^"]*)"$', 2) AS child FROM s
  WHERE regexp_matches(cleaned, '^([^="]+)="([^"]*)"$') AND regexp_extract(cleaned, '^([^="]+)="([^"]*)"$', 2) <> ''
    AND section IS NOT NULL
), mp AS (
  SELECT regexp_replace(manifest_path, '/metadata\.txt$', '') AS folder,
         (SELECT count(DISTINCT header) FROM s s2 WHERE s2.manifest_path = m.manifest_path) AS n_primaries,
         (SELECT count(DISTINCT child) FROM kids k WHERE k.manifest_path = m.manifest_path) AS n_children
  FROM (SELECT DISTINCT manifest_path FROM session_manifests WHERE manifest_path LIKE '%/metadata.txt') m
)
SELECT sess.folder, n_raw, n_blank, CAST(coalesce(oth.n, 0) AS INTEGER) AS n_other, total_bytes,
       CAST(coalesce(mp.n_primaries, 0) AS INTEGER) AS n_primaries, CAST(coalesce(mp.n_children, 0) AS INTEGER) AS n_children
FROM sess LEFT JOIN oth USING (folder) LEFT JOIN mp USING (folder)
