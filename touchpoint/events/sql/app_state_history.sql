-- Every row that the app registrations ever store: each user's first daily offer, and the first
-- known offer after an unknown one.
WITH candidates AS (
    SELECT
        app_events.* REPLACE (
            if(contains(report, 'organic'), 'organic', 'non-organic') AS campaign_type,
            CASE
                WHEN contains(report, 'organic') THEN 'organic'
                WHEN media_source NOT IN ('', 'null') THEN media_source
                ELSE 'unknown'
            END AS media_source,
            if(contains(report, 'organic'), 'organic', campaign) AS campaign,
            if(contains(report, 'organic'), 'organic', adset) AS adset
        ),
        user_id,
        character_id
    FROM app_events
    JOIN {{app_payload_fields}} USING (line_id)
    WHERE event_name IN ('af_registration', 'af_login', 'af_play_now', 'af_play_game')
        AND user_id NOT IN ('', 'null', 'unknown')
),
offers AS (
    SELECT *
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY game_code, user_id, report_date
        ORDER BY media_source = 'unknown', event_time NULLS FIRST, line_id
    ) = 1
),
accepted AS (
    SELECT *
    FROM offers
    WINDOW so_far AS (PARTITION BY game_code, user_id ORDER BY report_date)
    QUALIFY row_number() OVER so_far = 1
        OR (media_source <> 'unknown' AND count(nullif(media_source, 'unknown')) OVER so_far = 1)
)
SELECT
    *,
    lag(line_id) OVER days AS previous_line_id,
    lead(line_id) OVER days IS NULL AS is_final
FROM accepted
WINDOW days AS (PARTITION BY game_code, user_id ORDER BY report_date)
