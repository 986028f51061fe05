SELECT *, year(login_date)::INT AS source_year
FROM account_logins
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY loaded_at DESC) = 1
