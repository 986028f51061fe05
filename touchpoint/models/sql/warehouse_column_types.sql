WITH declared (column_name, ordinal, declared_type) AS (
    VALUES
        ('character_id', 1, 'Int64'), ('game_code', 2, 'String'), ('snapshot_date', 3, 'Date'),
        ('account_id', 4, 'Int64'), ('server_id', 5, 'String'), ('character_name', 6, 'String'),
        ('level', 7, 'Int32'), ('combat_power', 8, 'Float64'), ('is_banned', 9, 'UInt8'),
        ('created_at', 10, 'DateTime'), ('last_active_at', 11, 'DateTime'),
        ('banned_until', 12, 'DateTime')
),
cells AS (
    SELECT *
    FROM (SELECT game_code AS game, COLUMNS(*)::VARCHAR FROM {{ingest_cms_snapshot}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (game))))
)
SELECT
    game AS game_code,
    column_name,
    ordinal,
    if(declared_type = 'DateTime' AND bool_and(suffix(cell, ' 00:00:00')), 'Date', declared_type)
        AS warehouse_type,
    count(*) - count(cell) AS null_rows
FROM cells
JOIN declared USING (column_name)
GROUP BY game, column_name, ordinal, declared_type
