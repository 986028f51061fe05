SELECT * FROM {{fact_login}}
