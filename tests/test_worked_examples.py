"""Small test cases with expected results calculated by hand, independently of the SQL definitions."""

import pytest

from tests.awkward import GEO_CODES
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    collect_sorted_rows,
    write_source,
)
from touchpoint import queries
from touchpoint.analytics.attribution import measure_coverage
from touchpoint.analytics.payback import find_payback_dates


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Accounts 1 and 2 register via one campaign on day 0; account 3 is unattributed, on day 1."""
    logins = [(1, 0), (1, 1), (1, 1), (1, 3), (2, 0), (2, 2), (3, 1), (3, 2)]
    topups = [
        (1, 0, "gems", 2),
        (1, 2, "gems", 4),
        (1, 3, "pass", -4),
        (2, 3, "pass", 1),
    ]
    extract_fields = dict(game_code="a", loaded_at=timestamp_at(4))
    base = dict(
        game_code="a",
        platform="ios",
        media_source="net",
        campaign="c",
        report_date=day(0),
    )
    event = dict(base, report="r", event_name="af_registration")
    return write_source(
        tmp_path_factory.mktemp("worked"),
        games=[dict(game_code="a", is_web=0)],
        vip_tiers=[
            dict(game_code="a", tier=tier, min_revenue=1000 * tier) for tier in (1, 3)
        ],
        app_events=[
            dict(event, event_value=f'{{"user_id": {user}}}') for user in (1, 2)
        ],
        account_logins=[
            dict(
                extract_fields,
                log_id=log_id,
                account_id=account,
                login_date=day(offset),
            )
            for log_id, (account, offset) in enumerate(logins)
        ],
        topups=[
            dict(
                extract_fields,
                trans_id=trans_id,
                account_id=account,
                topup_date=day(offset),
            )
            | dict(package_id=package, topup_amount=coins)
            for trans_id, (account, offset, package, coins) in enumerate(topups)
        ],
        partner_reports=[dict(base, pull_date=day(1), total_cost="3", installs="5")],
        exchange_rates=[dict(currency="VND", rate_date=day(1), usd_per_unit=0.01)],
    )


# Expected rows omit the leading game_code column.
EXPECTED = {
    "cohort_retention": [
        (day(0), "net", 1, 2, 1, 0.5),
        (day(0), "net", 3, 2, 1, 0.5),
        (day(1), "unknown", 1, 1, 1, 1.0),
    ],
    "cohort_lifetime_value": [
        (day(0), "net", "c", 0, 2, 1, 1000, 500.0),
        (day(0), "net", "c", 3, 2, 2, 1500, 750.0),
        (day(1), "unknown", "unknown", 0, 1, 0, 0, 0.0),
    ],
    "campaign_return": [
        ("net", "c", 3.0, 5, 2, 2, 1500, 1.5, 500.0),
        ("unknown", "unknown", 0.0, 0, 1, 0, 0, 0.0, None),
    ],
    "campaign_payback": [("net", "c", day(0), day(2), 2, -3.0, 2.0, 1000)],
    "vip_tier_population": [
        (day(0), 1, 1, 1, 1000),
        (day(1), 1, 1, 0, 1000),
        (day(2), 3, 1, 1, 3000),
        (day(3), 0, 1, 1, 500),
        (day(3), 1, 1, 1, 1000),
    ],
    "package_performance": [
        ("gems", 1, 1, 1, 2, 3000, 1.0, 3000.0),
        ("pass", 2, 1, 0, 2, -1500, 0.0, -750.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, source, name):
    result = getattr(queries, name)(spark, source)
    assert_same_rows(collect_sorted_rows(result.drop("game_code")), EXPECTED[name])


def test_normalizes_geo_and_carrier_fields(spark, tmp_path):
    cases = {
        ("VN MobiFone", "HN", "VN", "NA"): (
            "mobifone",
            "Hanoi City",
            "Vietnam",
            "North America",
        ),
        (None, "HN", "NA", "XX"): ("null", "Hardap", "Namibia", "unknown"),
        ("Tel", "Djong Nai Province", "Vietnam", "Asia"): (
            "tel",
            "Dong Nai",
            "Viet Nam",
            "Asia",
        ),
        ("", None, None, None): ("", None, None, None),
    }
    columns = ("carrier", "state", "country_code", "region")
    events = [dict(zip(columns, raw)) for raw in cases]
    source = write_source(tmp_path, app_events=events, geo_codes=GEO_CODES)
    actual = collect_sorted_rows(
        queries.geo_carrier_cleanup(spark, source), "line_id", *columns
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_malformed_payload_cannot_escape_json_wrapper(spark, tmp_path):
    # These malformed JSON payloads are synthetic.
    payloads = [
        '{"user_id":"7"}],"x":[1',
        '{"user_id":"7"}]}',
        '{"user_id":"7"},{"x":1}]}',
    ]
    event = dict(
        game_code="a", platform="ios", report="r", report_date=day(0), device_id="d"
    )
    event |= dict(event_time=timestamp_at(0), event_name="af_login")
    source = write_source(
        tmp_path, app_events=[dict(event, event_value=text) for text in payloads]
    )
    assert (
        collect_sorted_rows(queries.app_payload_fields(spark, source), "user_id")
        == [("",)] * 3
    )
    assert (
        collect_sorted_rows(queries.app_event_quarantine(spark, source), "reason")
        == [("bad_payload",)] * 3
    )


def test_later_spend_resets_payback_date(spark):
    cash_flows = [(0, 0.0, 1), (1, 5.0, 0), (2, 0.0, 6), (3, 4.0, 0), (5, 0.004, 2)]
    daily_cash_flows = spark.createDataFrame(
        [
            ("a", "net", "c", day(offset), cost, revenue, 1.0)
            for offset, cost, revenue in cash_flows
        ],
        "game_code media_source campaign day cost revenue usd_per_unit".split(),
    )
    expected = [("a", "net", "c", day(1), day(5), 4, -4.0, -0.004, 0)]
    assert_same_rows(
        collect_sorted_rows(find_payback_dates(daily_cash_flows)), expected
    )


def test_coverage_buckets_users_by_attribution_delay(spark):
    changes = [
        (1, 0, "net"),
        (2, 7, "net"),
        (3, 8, "net"),
        *((n, 0, "unknown") for n in (2, 3, 4)),
    ]
    rows = [("a", user, day(offset), source) for user, offset, source in changes]
    df = spark.createDataFrame(
        rows, ["game_code", "user_id", "report_date", "media_source"]
    )
    assert collect_sorted_rows(measure_coverage(df)) == [
        ("a", day(0), 4, 1, 1, 1, 1, 0.75)
    ]


def test_topup_corrections_and_character_turnover(spark, tmp_path):
    topup_versions = [(1, 1, 5), (1, 9, 3), (2, 1, 5), (2, 2, 5)]
    snapshots = [
        (0, 1, 1, False),
        (0, 2, 1, False),
        (1, 1, 2, True),
        (1, 3, 1, None),
        (1, 4, 1, None),
    ]
    source = write_source(
        tmp_path,
        topups=[
            dict(
                trans_id=n,
                game_code="a",
                topup_date=day(0),
                loaded_at=timestamp_at(d),
                topup_amount=coins,
            )
            for n, d, coins in topup_versions
        ],
        cms_characters=[
            dict(
                game_code="a",
                snapshot_date=day(d),
                character_id=n,
                level=level,
                is_banned=banned,
            )
            for d, n, level, banned in snapshots
        ],
    )
    corrections = collect_sorted_rows(queries.topup_corrections(spark, source))
    assert corrections == [
        (1, "a", day(0), timestamp_at(9), "topup_amount", -1000, True)
    ]
    metrics = ("characters", "added", "vanished", "levelled_up", "newly_banned")
    assert collect_sorted_rows(queries.character_turnover(spark, source), *metrics) == [
        (3, 2, 1, 1, 1)
    ]
