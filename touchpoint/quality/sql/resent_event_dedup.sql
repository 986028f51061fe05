SELECT line_id, game_code, report_date, device_id, event_name, event_time, copies, last_report_date
FROM (
    SELECT
        * EXCLUDE (line_id, report_date),
        first(line_id ORDER BY report_date, line_id) AS line_id,
        min(report_date) AS report_date,
        count(*) AS copies,
        max(report_date) AS last_report_date
    FROM app_events
    GROUP BY ALL
)
