WITH closed AS (
    SELECT account_id::VARCHAR AS id FROM cms_characters WHERE account_id IS NOT NULL
    EXCEPT
    SELECT account_id::VARCHAR FROM {{ingest_cms_snapshot}}
),
app_lines AS (
    SELECT
        report_date,
        device_id,
        customer_user_id,
        EXISTS (FROM closed WHERE id IN (customer_user_id, user_id)) AS is_erased
    FROM app_events JOIN {{app_payload_fields}} USING (line_id)
),
web_lines AS (
    SELECT *, try_cast(event_value AS JSON) ->> '$.af_fid' AS user_id FROM web_events
),
own_devices AS (
    SELECT device_id FROM app_lines WHERE is_erased AND device_id <> ''
    EXCEPT
    SELECT device_id FROM app_lines WHERE NOT is_erased AND customer_user_id <> ''
),
judged (table_name, day, is_erased) AS (
    SELECT 'account_logins', login_date, account_id::VARCHAR IN (FROM closed) FROM account_logins
    UNION ALL
    SELECT 'topups', topup_date, account_id::VARCHAR IN (FROM closed) FROM topups
    UNION ALL
    SELECT 'cms_characters', snapshot_date, account_id::VARCHAR IN (FROM closed) FROM cms_characters
    UNION ALL
    SELECT 'app_events', report_date, is_erased FROM app_lines
    UNION ALL
    SELECT 'web_events', drop_date, EXISTS (FROM closed WHERE id IN (customer_user_id, user_id))
    FROM web_lines
    UNION ALL
    SELECT 'app_installs', report_date, device_id IN (FROM own_devices) FROM app_installs
)
SELECT
    table_name,
    day,
    count(*) FILTER (is_erased) AS erased_rows,
    count(*) FILTER (is_erased IS NOT TRUE) AS kept_rows
FROM judged
GROUP BY ALL
