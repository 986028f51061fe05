WITH offers AS (
    SELECT line.*, user_id, character_id, sign_up_method
    FROM {{routed_web_lines}}
    WHERE user_id NOT IN ('', 'null', 'unknown') AND line.event_name IN (
        'af_web_registration', 'af_registration', 'af_login', 'af_h5_play_game',
        'af_h5_tutorial_complete'
    )
    QUALIFY row_number() OVER (
        PARTITION BY line.game_code, user_id, line.drop_date
        ORDER BY raw_event_time NULLS FIRST, line.line_id
    ) = 1
),
labelled AS (
    SELECT * REPLACE (
        if(media_source IN ('', 'null'), 'unknown', media_source) AS media_source,
        if(NOT isnan(event_revenue), event_revenue, 0) AS event_revenue
    )
    FROM offers
)
SELECT *
FROM labelled
WINDOW days AS (PARTITION BY game_code, user_id)
QUALIFY drop_date = coalesce(
    min(drop_date) FILTER (media_source <> 'unknown') OVER days, min(drop_date) OVER days
)
