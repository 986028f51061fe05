WITH cut AS (SELECT max(login_date) - 3 AS day FROM account_logins),
early_logins AS (SELECT * FROM account_logins WHERE loaded_at < (SELECT day FROM cut)),
early_topups AS (SELECT * FROM topups WHERE loaded_at < (SELECT day FROM cut)),
early_events AS (SELECT * FROM app_events WHERE report_date < (SELECT day FROM cut))
SELECT *
FROM (
    WITH account_logins AS (SELECT * FROM early_logins),
    topups AS (SELECT * FROM early_topups),
    app_events AS (SELECT * FROM early_events)
    SELECT * FROM {{dim_user_app}}
)
