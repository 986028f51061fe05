SELECT *
FROM cms_characters
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY game_code)
