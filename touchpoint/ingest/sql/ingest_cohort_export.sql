SELECT * EXCLUDE (line_id)
FROM (
    SELECT
        game_code,
        cohort_day,
        coalesce(media_source, 'unknown') AS media_source,
        coalesce(campaign, 'unknown') AS campaign,
        coalesce(adset_name, 'unknown') AS adset_name,
        if(NOT isnan(users), users, 0) AS users,
        if(NOT isnan(cost), cost, 0) AS cost,
        if(NOT isnan(average_ecpi), average_ecpi, 0) AS average_ecpi,
        pulled_at,
        line_id
    FROM cohort_exports
    WHERE cohort_day IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY game_code, cohort_day, media_source, campaign, adset_name
    ORDER BY pulled_at DESC, line_id DESC
) = 1
