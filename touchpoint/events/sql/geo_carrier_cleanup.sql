WITH placed AS (SELECT * FROM app_events)
SELECT * FROM {{cleaned_places}}
