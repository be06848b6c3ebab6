WITH RECURSIVE links AS (
  SELECT DISTINCT a.au_id AS src, b.au_id AS dst
  FROM title_authors a JOIN title_authors b ON a.title_id = b.title_id
),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
grouped AS (SELECT src AS au_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT au_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
