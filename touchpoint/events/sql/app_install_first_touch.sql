WITH placed AS (SELECT *, NULL::VARCHAR AS region FROM {{best_install_lines}})
SELECT
    game_code, platform, report_date, device_id, line_id, event_time,
    coalesce(COLUMNS('^(event_name|event_revenue_currency|cost_model)$'), '') AS '\1',
    cost_value,
    coalesce(cost_currency, '') AS cost_currency,
    coalesce(COLUMNS('^(partner|campaign_type)$'), '') AS '\1',
    coalesce(COLUMNS('^(media_source|channel|campaign|adset|adset_id)$'), '') AS '\1',
    coalesce(COLUMNS('^(country_code|state|city|ip|operator|carrier)$'), '') AS '\1',
    coalesce(COLUMNS('^(advertising_id|idfa|android_id|imei|idfv)$'), '') AS '\1',
    coalesce(COLUMNS('^(os_version|device_model|device_category)$'), '') AS '\1',
    coalesce(COLUMNS('^(contributor_1_(partner|media_source|campaign|touch_type))$'), '') AS '\1',
    contributor_1_touch_time,
    coalesce(COLUMNS('^(contributor_2_(partner|media_source|campaign|touch_type))$'), '') AS '\1',
    contributor_2_touch_time,
    coalesce(COLUMNS('^(contributor_3_(partner|media_source|campaign|touch_type))$'), '') AS '\1',
    contributor_3_touch_time
FROM (
    SELECT placed.* REPLACE (
        clean.carrier AS carrier, clean.state AS state, clean.country_code AS country_code
    )
    FROM placed
    JOIN {{cleaned_places}} clean USING (line_id)
)
