WITH expected AS (
    SELECT connector, feed, unnest(days)::DATE AS drop_date
    FROM (
        SELECT
            unnest((SELECT list_distinct(list(connector)) FROM games)) AS connector,
            feed,
            (SELECT generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY) FROM feed_files)
                AS days
        FROM (SELECT DISTINCT feed FROM feed_files)
    )
)
SELECT
    connector,
    feed,
    drop_date,
    count(file_id) AS files,
    min(arrived_at) AS first_arrived_at,
    CASE
        WHEN files = 0 THEN 'missing'
        WHEN first_arrived_at > drop_date + 2 THEN 'late'
        ELSE 'ready'
    END AS status
FROM expected
LEFT JOIN feed_files USING (connector, feed, drop_date)
GROUP BY connector, feed, drop_date
