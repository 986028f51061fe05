SELECT *, count(DISTINCT loaded_at) OVER (PARTITION BY trans_id) AS versions
FROM topups
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at DESC) = 1
