WITH deliveries AS (
    SELECT *, coalesce(report_date BETWEEN pull_date - 2 AND pull_date, false) AS in_span
    FROM partner_reports
)
SELECT
    game_code,
    platform,
    pull_date,
    pull_date - 2 AS date_from,
    status,
    count(*) AS lines,
    count(*) FILTER (NOT in_span) AS lines_outside,
    (count(DISTINCT report_date) FILTER (in_span))::INT AS days_covered
FROM deliveries
JOIN {{app_statuses}} USING (game_code, platform)
GROUP BY ALL
