"""Reference implementations of selected queries in plain DuckDB SQL, used to test their results."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# All columns of ``benchmark_overlap`` except the spans.
BENCHMARK_OVERLAP_SQL = f"""
WITH doc AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
item_window AS (
    SELECT item_id, least(len(words), 13) AS width, array_to_string(words[i:i + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS i
          FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0)),
doc_window AS (
    SELECT doc_id, width, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
          FROM doc, (SELECT DISTINCT width FROM item_window))),
hit AS (
    SELECT doc_id, count(DISTINCT word_no) AS words_hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word_no
          FROM doc_window JOIN item_window USING (width, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM doc LEFT JOIN hit USING (doc_id)"""

# The rule-based part of ``url_verdicts``. The verdict is null if no rule matches.
URL_RULE_VERDICTS_SQL = """
WITH page AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(site || prefix, len(site || prefix)) AS rule,
       arg_max(ruling, len(site || prefix)) AS verdict
FROM page
LEFT JOIN (VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
                  ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
                  ('block', 'net', '/fr/')) listed(ruling, site, prefix)
       ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, prefix)
GROUP BY ALL"""
