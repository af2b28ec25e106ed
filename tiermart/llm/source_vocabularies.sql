-- Differences in vocabulary between the sources of each language: see vocabulary_audit.audit_sources.
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (
    SELECT lang, term, count(*)::HUGEINT AS c FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 30
),
langs AS (SELECT lang, sum(c) AS n, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (
    SELECT g.lang, g.source, coalesce(sum(c), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) AS g LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
shares AS (
    SELECT t.lang, t.source, k.term, coalesce(c.c, 0) AS c,
           1 + 1000000000 * (coalesce(c.c, 0) + 5) // (t.n + 5 * l.v) AS p,
           1 + 1000000000 * (k.c + 5) // (l.n + 5 * l.v) AS q
    FROM totals AS t JOIN langs AS l USING (lang) JOIN kept AS k USING (lang)
    LEFT JOIN counts AS c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term
),
distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares AS a JOIN shares AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM totals AS a JOIN totals AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances AS d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
