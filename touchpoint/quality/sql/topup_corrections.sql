WITH first_extracts AS (
    SELECT *
    FROM topups
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY loaded_at) = 1
)
SELECT
    trans_id,
    now.game_code,
    now.topup_date,
    now.loaded_at AS corrected_at,
    concat_ws(
        ',',
        if(now.account_id IS DISTINCT FROM was.account_id, 'account_id', NULL),
        if(now.game_code IS DISTINCT FROM was.game_code, 'game_code', NULL),
        if(now.os_type IS DISTINCT FROM was.os_type, 'os_type', NULL),
        if(now.os_name IS DISTINCT FROM was.os_name, 'os_name', NULL),
        if(now.package_id IS DISTINCT FROM was.package_id, 'package_id', NULL),
        if(now.topup_date IS DISTINCT FROM was.topup_date, 'topup_date', NULL),
        if(now.topup_desc IS DISTINCT FROM was.topup_desc, 'topup_desc', NULL),
        if(now.payment_type IS DISTINCT FROM was.payment_type, 'payment_type', NULL),
        if(now.payment_name IS DISTINCT FROM was.payment_name, 'payment_name', NULL),
        if(now.topup_amount IS DISTINCT FROM was.topup_amount, 'topup_amount', NULL)
    ) AS changed_columns,
    (coalesce(now.topup_amount, 0) - coalesce(was.topup_amount, 0)) * 500 AS revenue_change,
    now.loaded_at >= now.topup_date + 9 AS beyond_lookback
FROM {{ingest_topups}} now
JOIN first_extracts was USING (trans_id)
WHERE changed_columns <> ''
