"""Reference SQL for the filter interaction audit: it plays every order step by step."""

FILTER_INTERACTION_AUDIT_SQL = """
WITH
docs AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t FROM documents),
words AS (
  SELECT *, list_filter(regexp_split_to_array(t, '[\\x20\\x09-\\x0D]+'), lambda x: x <> '') AS w, min(doc_id) OVER (PARTITION BY t) AS first
  FROM docs),
judged AS (
  SELECT part, doc_id,
    concat(
      CASE WHEN len(w) < 200 THEN 'A' END,
      CASE WHEN 100 * len(list_distinct(w)) < 50 * len(w) THEN 'B' END,
      CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 3 * length(t) THEN 'C' END,
      CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
      CASE WHEN doc_id > first THEN 'E' END) AS fails,
    coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM words LEFT JOIN labels l USING (doc_id)),
counts AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM judged GROUP BY part, fails),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS k),
orders AS (
  SELECT a.k || b.k || c.k || d.k || e.k AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.k, b.k, c.k, d.k, e.k])) = 5),
met AS (
  SELECT *, CASE WHEN fails = '' THEN 9 ELSE list_min([instr(filter_order, x) for x in string_split(fails, '')]) END AS place
  FROM counts, orders),
steps AS (
  SELECT part, filter_order, s.step, substr(filter_order, s.step, 1) AS k,
    coalesce(sum(n) FILTER (place > s.step), 0) AS kept,
    coalesce(sum(n) FILTER (place = s.step), 0) AS removed,
    coalesce(sum(n) FILTER (place < s.step AND contains(fails, substr(filter_order, s.step, 1))), 0) AS redundant,
    coalesce(sum(n) FILTER (fails = substr(filter_order, s.step, 1)), 0) AS unique_fails,
    coalesce(sum(good) FILTER (place = s.step), 0) AS good_lost,
    coalesce(sum(toxic) FILTER (place = s.step), 0) AS toxic_lost
  FROM met, (SELECT unnest([1, 2, 3, 4, 5]) AS step) s
  GROUP BY ALL)
SELECT part, filter_order, step, kept::bigint AS kept, removed::bigint AS removed, redundant::bigint AS redundant,
  unique_fails::bigint AS unique_fails, good_lost::bigint AS good_lost, toxic_lost::bigint AS toxic_lost,
  (sum(removed) OVER (PARTITION BY part, k))::bigint AS shapley
FROM steps
"""
