SELECT
    game_code,
    device_id,
    line_id,
    list_filter(
        [
            contributor_3_media_source, contributor_2_media_source, contributor_1_media_source,
            media_source
        ],
        lambda source: source <> ''
    ) AS path
FROM {{best_install_lines}}
