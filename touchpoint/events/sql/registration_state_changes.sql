SELECT
    game_code,
    user_id,
    if(previous_line_id IS NULL, 'insert', 'upgrade') AS change,
    report_date,
    line_id,
    media_source,
    coalesce(campaign, '') AS campaign,
    previous_line_id
FROM {{app_state_history}}
