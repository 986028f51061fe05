WITH touches AS (SELECT * FROM {{app_state_history}} WHERE is_final)
SELECT * FROM {{described_users}}
