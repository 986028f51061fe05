SELECT *
FROM (
    SELECT
        line_id,
        unnest([
            'af_order_id',
            'af_ext/login_method',
            'af_content/user_id',
            'af_content/af_extra_data/server_name'
        ]) AS path,
        unnest([
            payload ->> '$.af_order_id',
            ext ->> '$.login_method',
            content ->> '$.user_id',
            extra ->> '$.server_name'
        ]) AS value
    FROM {{opened_payloads}}
)
WHERE value <> ''
