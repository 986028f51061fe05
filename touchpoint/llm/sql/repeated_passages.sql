WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
), windows AS (
    SELECT row_id, place, hex(content[place:place]) AS digits,
        CASE WHEN place + 199 <= octet_length(content)
            THEN md5_number(content[place:place + 199]) END AS digest
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM texts)
), starts AS (
    SELECT *, digest IS NOT NULL AND count(*) OVER (PARTITION BY digest) > 1 AS is_repeated
    FROM windows
), covered AS (
    SELECT *,
        bool_or(is_repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 199 PRECEDING) AS is_removed
    FROM starts
), marked AS (
    SELECT *,
        is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY row_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN marked USING (row_id)
GROUP BY row_id, doc_id
