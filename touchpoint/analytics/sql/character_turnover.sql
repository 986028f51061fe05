WITH characters AS (
    SELECT
        game_code, snapshot_date, character_id, max(level) AS level,
        coalesce(bool_or(is_banned), false) AS is_banned
    FROM cms_characters
    WHERE character_id IS NOT NULL
    GROUP BY ALL
),
reads AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY game_code ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT game_code, snapshot_date FROM characters)
    QUALIFY previous_date IS NOT NULL
),
now AS (SELECT * FROM reads JOIN characters USING (game_code, snapshot_date)),
was AS (
    SELECT *
    FROM reads
    JOIN (SELECT * RENAME (snapshot_date AS previous_date) FROM characters)
        USING (game_code, previous_date)
)
SELECT
    game_code,
    snapshot_date,
    previous_date,
    count(now.character_id) AS characters,
    count(*) FILTER (now.level > was.level) AS levelled_up,
    count(*) FILTER (now.is_banned AND NOT was.is_banned) AS newly_banned,
    count(*) FILTER (was.character_id IS NULL) AS added,
    count(*) FILTER (now.character_id IS NULL) AS vanished
FROM now
FULL JOIN was USING (game_code, snapshot_date, previous_date, character_id)
GROUP BY ALL
