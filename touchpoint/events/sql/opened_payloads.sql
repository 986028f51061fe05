-- Every in-app line with the levels of its payload, each null unless it is valid JSON.
SELECT
    *,
    try_cast(event_value AS JSON) AS payload,
    try_cast(payload ->> '$.af_ext' AS JSON) AS ext,
    try_cast(payload ->> '$.af_content' AS JSON) AS content,
    try_cast(content ->> '$.af_extra_data' AS JSON) AS extra
FROM app_events
