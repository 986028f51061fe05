-- The model rows as the run for run.day sees them. The enclosing statement defines run.
WITH seen_app_events AS (FROM app_events WHERE report_date <= (SELECT day FROM run)),
seen_installs AS (FROM app_installs WHERE report_date <= (SELECT day FROM run)),
seen_web_events AS (FROM web_events WHERE drop_date <= (SELECT day FROM run)),
seen_partner_reports AS (FROM partner_reports WHERE pull_date <= (SELECT day FROM run)),
seen_logins AS (FROM account_logins WHERE loaded_at < (SELECT day + 2 FROM run)),
seen_topups AS (FROM topups WHERE loaded_at < (SELECT day + 2 FROM run)),
seen_cohorts AS (FROM cohort_exports WHERE pulled_at < (SELECT day + 2 FROM run))
SELECT * FROM (
    WITH app_events AS (FROM seen_app_events),
    app_installs AS (FROM seen_installs),
    web_events AS (FROM seen_web_events),
    partner_reports AS (FROM seen_partner_reports),
    account_logins AS (FROM seen_logins),
    topups AS (FROM seen_topups),
    cohort_exports AS (FROM seen_cohorts)
    SELECT * FROM {{keyed_model_rows}}
)
