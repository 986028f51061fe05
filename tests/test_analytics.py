"""Tests for reports without a SQL definition, using brute force, error bounds or synthetic data."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import compute_hop_distances
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    get_reference_rows,
    read_source,
    collect_sorted_rows,
    run_sql,
    sample,
    write_source,
)
from touchpoint import queries
from touchpoint.analytics.estimates import SENDER_COLUMNS, heavy_hitters

MISSING_VALUES = (None, "", "null", "unknown")


@pytest.fixture(params=["sample", "awkward"])
def source(request, awkward_source) -> str:
    return sample("sf0.01") if request.param == "sample" else awkward_source


def test_identity_graph_components(spark, source):
    events = read_source(source, "app_events") + read_source(source, "web_events")
    events = [
        event for event in events if event["customer_user_id"] not in MISSING_VALUES
    ]
    memberships = {
        (event["customer_user_id"], (id_type, event[id_type]))
        for event in events
        for id_type in ("device_id", "web_id")
        if event.get(id_type) not in MISSING_VALUES
    }
    expected = []
    for account in {event["customer_user_id"] for event in events}:
        component = compute_hop_distances(memberships, account)
        id_counts = Counter(
            id_type
            for id_type, _ in {
                link for member, link in memberships if member in component
            }
        )
        expected.append(
            (
                account,
                min(component),
                len(component),
                id_counts["device_id"],
                id_counts["web_id"],
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.identity_graph_components(spark, source)), expected
    )


def brute_force_suggestions(source: str) -> list[tuple]:
    users = get_reference_rows(source, "app_registration_upsert")
    media_sources = {
        (user["game_code"], user["user_id"]): user["media_source"] for user in users
    }
    user_by_line_id = {
        row["line_id"]: row["user_id"]
        for row in get_reference_rows(source, "app_payload_fields")
    }
    memberships = {
        (user, (event["game_code"], event["device_id"]))
        for event in read_source(source, "app_events")
        if event["device_id"]
        and (user := (event["game_code"], user_by_line_id[event["line_id"]]))
        in media_sources
    }
    expected = []
    for user in (
        user
        for user, media_source in media_sources.items()
        if media_source == "unknown"
    ):
        distances = compute_hop_distances(memberships, user).items()
        candidates = [
            (hops, node[1], media_sources[node])
            for node, hops in distances
            if media_sources[node] != "unknown"
        ]
        hops, nearest_user_id, media_source = min(
            candidates, default=(None, None, "unknown")
        )
        expected.append((*user, nearest_user_id, hops, media_source))
    return expected


def test_attribution_link_propagation(spark, source):
    result_df = queries.attribution_link_propagation(spark, source)
    assert_same_rows(collect_sorted_rows(result_df), brute_force_suggestions(source))


def test_attribution_propagates_only_through_registered_users_of_same_game(
    spark, tmp_path
):
    def make_event(user, device, media_source=None, game="a", event_name="af_login"):
        payload = json.dumps({"af_fid": user})
        base_row = dict(game_code=game, report="r", report_date=day(0), platform="pc")
        return dict(
            base_row,
            event_name=event_name,
            event_value=payload,
            device_id=device,
            media_source=media_source,
        )

    events = [
        make_event("known", "d1", "net_a"),
        make_event("near", "d1"),
        make_event("near", "d2"),
        make_event("far", "d2"),
    ]
    events += [
        make_event("guest", device, event_name="af_ad_view") for device in ("d1", "d3")
    ]
    events += [make_event("cut off", "d3"), make_event("elsewhere", "d1", game="b")]
    result_df = queries.attribution_link_propagation(
        spark, write_source(tmp_path, app_events=events)
    )
    assert collect_sorted_rows(result_df) == [
        ("a", "cut off", None, None, "unknown"),
        ("a", "far", "known", 2, "net_a"),
        ("a", "near", "known", 1, "net_a"),
        ("b", "elsewhere", None, None, "unknown"),
    ]


def compute_conversion_probability(
    transitions: dict, removed_channel: str | None = None
) -> float:
    """Return the conversion probability by iterating the Markov chain until it converges."""
    state_probs, conversion_prob = {0: 1.0}, 0.0
    while sum(state_probs.values()) > 1e-15:
        next_probs = Counter()
        for state, prob in state_probs.items():
            for next_state, count in transitions[state].items():
                next_probs[next_state] += prob * count / transitions[state].total()
        conversion_prob += next_probs[1]
        state_probs = {
            state: prob
            for state, prob in next_probs.items()
            if state not in (1, -1, removed_channel)
        }
    return conversion_prob


def test_markov_removal_effects(spark, source):
    paying_devices = {
        (event["game_code"], event["device_id"])
        for event in read_source(source, "app_events")
        if event["event_name"] in ("af_pay_success", "af_h5_pay_success")
    }
    transitions_by_game = defaultdict(lambda: defaultdict(Counter))
    for install in get_reference_rows(source, "touch_paths"):
        if install["device_id"]:
            end_state = (
                1
                if (install["game_code"], install["device_id"]) in paying_devices
                else -1
            )
            for state, next_state in pairwise([0, *install["path"], end_state]):
                transitions_by_game[install["game_code"]][state][next_state] += 1
    expected = []
    for game, transitions in transitions_by_game.items():
        base_prob = compute_conversion_probability(transitions)
        for channel in set(transitions) - {0}:
            prob_without = compute_conversion_probability(transitions, channel)
            expected.append(
                (
                    game,
                    channel,
                    base_prob,
                    prob_without,
                    1 - prob_without / base_prob if base_prob else None,
                )
            )
    assert_same_rows(
        collect_sorted_rows(queries.markov_channel_attribution(spark, source)), expected
    )


def assert_device_estimates_within_tolerance(spark, source: str) -> None:
    exact = run_sql(
        source,
        """
        SELECT game_code, period, min(coalesce(start, event_time))::DATE AS period_start,
            count(*) AS events, count(DISTINCT device_id) AS devices
        FROM (
            SELECT *, date_trunc(nullif(period, 'all'), event_time) AS start
            FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS period FROM app_events)
        )
        WHERE device_id <> '' AND event_time IS NOT NULL
        GROUP BY game_code, period, start
        """,
    )
    exact = sorted(tuple(row.values()) for row in exact.to_pylist())
    estimated = collect_sorted_rows(queries.approx_active_devices(spark, source))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05
    )


def test_active_devices(spark, source):
    assert_device_estimates_within_tolerance(spark, source)


def test_active_devices_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    events = [
        dict(
            game_code="a",
            event_time=timestamp_at(offset),
            device_id=f"d{20_000 * offset + n}",
        )
        for offset in range(3)
        for n in range(50_000)
    ]
    assert_device_estimates_within_tolerance(
        spark, write_source(tmp_path, app_events=events)
    )


def test_spend_percentiles(spark, source):
    spend = defaultdict(Counter)
    for row in get_reference_rows(source, "fact_transaction"):
        spend[row["game_code"]][row["account_id"]] += row["revenue"]
    payer_totals = {
        game: sorted((+payer_spend).values())
        for game, payer_spend in spend.items()
        if +payer_spend
    }
    actual = collect_sorted_rows(queries.approx_spend_percentiles(spark, source))
    assert [row[:2] for row in actual] == [
        (g, p) for g in sorted(payer_totals) for p in (25, 50, 75, 90, 99)
    ]
    for game, percentile, payer_count, estimate in actual:
        min_rank = bisect_left(payer_totals[game], estimate) + 1
        max_rank = bisect_right(payer_totals[game], estimate)
        tolerance = 0.005 * payer_count + 1
        assert payer_count == len(payer_totals[game]) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * payer_count / 100
            <= max_rank + tolerance
        )


def test_heavy_hitters(spark, source):
    expected = []
    for column in SENDER_COLUMNS:
        counts = Counter(
            event[column]
            for event in read_source(source, "app_events")
            if event[column]
        )
        total = counts.total()
        expected += [
            (column, value, total, n) for value, n in counts.items() if 100 * n >= total
        ]
    assert_same_rows(
        collect_sorted_rows(queries.approx_heavy_hitters(spark, source)), expected
    )


def test_heavy_hitters_includes_value_at_exactly_one_percent(spark):
    sender = when(col("id").between(70_000, 71_999), "bot").otherwise(
        col("id").cast("string")
    )
    events_df = spark.range(200_000, numPartitions=16).select(sender.alias("ip"))
    assert collect_sorted_rows(heavy_hitters(events_df, "ip")) == [
        ("ip", "bot", 200_000, 2_000)
    ]


@pytest.fixture(scope="module")
def planted_fraud(tmp_path_factory) -> str:
    """Write synthetic installs for two noisy but legitimate sources and three fraud patterns."""
    rng, installs, events = random.Random(5), [], []

    def add_install(
        media_source, seconds_to_install, event_count, ip=None, advertising_id=None
    ):
        device = f"{media_source}-{len(installs)}"
        installs.append(
            dict(
                game_code="a",
                report="installs_report",
                device_id=device,
                media_source=media_source,
                event_time=timestamp_at(5),
                attributed_touch_time=(
                    None
                    if seconds_to_install is None
                    else timestamp_at(5, seconds=-seconds_to_install)
                ),
                ip=ip or f"home-{rng.randrange(5000)}",
                advertising_id=advertising_id or device,
            )
        )
        events.extend([dict(game_code="a", device_id=device)] * event_count)

    for _ in range(600):
        seconds_to_install = rng.choice([None, *[rng.lognormvariate(6.5, 1.5)] * 9])
        untracked_id = rng.choice([None, None, "00000000-0000-0000-0000-000000000000"])
        add_install(
            rng.choice(["honest_a", "honest_b"]),
            seconds_to_install,
            rng.choice([0, 1, 3]),
            None,
            untracked_id,
        )
    for n in range(40):
        add_install("injector", rng.uniform(-20, 9), event_count=2)
        add_install("farm", 600, event_count=0, ip=f"rack-{n // 10}")
        add_install("resetter", 600, event_count=0, advertising_id=f"phone-{n // 4}")
    folder = tmp_path_factory.mktemp("fraud")
    return write_source(
        folder, app_installs=installs + installs[:50], app_events=events
    )


def test_fraud_scoring_separates_fraudulent_from_legitimate_installs(
    spark, planted_fraud
):
    scored_pdf = queries.install_fraud_scoring(spark, planted_fraud).toPandas()
    assert len(scored_pdf) == 720 and scored_pdf["fraud_score"].between(0, 1).all()
    suspect_rates = scored_pdf.groupby("media_source")["is_suspect"].mean()
    assert suspect_rates[["injector", "farm", "resetter"]].min() == 1
    assert suspect_rates[["honest_a", "honest_b"]].max() < 0.02
    assert set(scored_pdf.loc[scored_pdf["media_source"] == "farm", "reasons"]) == {
        "shared_address,no_play"
    }


def test_only_fraudulent_partners_are_challenged(spark, planted_fraud):
    challenged_df = queries.partner_fraud_summary(spark, planted_fraud).where(
        "challenge"
    )
    assert collect_sorted_rows(challenged_df, "media_source") == [
        ("farm",),
        ("injector",),
        ("resetter",),
    ]


def test_scores_each_install_once_and_flags_repeat_installs(spark, source):
    installs = {
        (row["game_code"], row["device_id"], row["event_time"])
        for row in read_source(source, "app_installs")
        if row["device_id"] and row["report"].endswith("installs_report")
    }
    first_install_times = {}
    for game, device, install_time in sorted(
        install for install in installs if install[2]
    ):
        first_install_times.setdefault((game, device), install_time)
    repeat_installs = {
        install
        for install in installs
        if install[2] not in (None, first_install_times.get(install[:2]))
    }

    scored_df = queries.install_fraud_scoring(spark, source).where(
        "fraud_score BETWEEN 0 AND 1"
    )
    rows = collect_sorted_rows(
        scored_df, "game_code", "device_id", "install_time", "media_source", "reasons"
    )
    assert {row[:3] for row in rows} == installs and len(
        {row[:4] for row in rows}
    ) == len(rows)
    assert (
        repeat_installs
        and {row[:3] for row in rows if "repeat_install" in row[4]} == repeat_installs
    )


def test_carrier_ip_with_installs_spread_over_months_is_not_suspect(spark, tmp_path):
    base_row = dict(
        game_code="a", report="installs_report", platform="ios", ip="10.0.0.1"
    )
    installs = [
        dict(
            base_row,
            device_id=f"d{n}",
            report_date=day(n // 2),
            event_time=timestamp_at(n // 2),
        )
        for n in range(200)
    ]
    scored_df = queries.install_fraud_scoring(
        spark, write_source(tmp_path, app_installs=installs)
    )
    assert set(collect_sorted_rows(scored_df, "devices_on_ip", "is_suspect")) == {
        (2, False)
    }


def make_postback_file(feed: str, records: list[str]) -> dict:
    header = (
        "postback_id,game_code,media_source,campaign,conversion_value,is_attributed"
    )
    body = "\n".join([header, *records])
    return dict(
        connector="c",
        feed=feed,
        drop_date=day(0),
        arrived_at=timestamp_at(1),
        body=body,
    )


def band(
    game: str, conversion_value: int, min_usd: float, max_usd: float | None
) -> dict:
    return dict(
        game_code=game,
        conversion_value=conversion_value,
        min_usd=min_usd,
        max_usd=max_usd,
    )


def test_postback_revenue_estimate_uses_per_game_conversion_bands(spark, tmp_path):
    rng = random.Random(9)
    records = []
    expected = Counter()
    band_widths = {"a": 0.1, "b": 3.0}
    for postback_id in range(6000):
        game, campaign = rng.choice("ab"), rng.choice(["cheap", "rich"])
        band_position = (
            rng.uniform(5, 30) if campaign == "cheap" else rng.uniform(30, 64)
        )
        expected[f"{game} {campaign}"] += band_position * band_widths[game]
        conversion_value = rng.choice([int(band_position)] * 3 + ["", "junk", 64])
        records.append(f"{postback_id},{game},net,{campaign},{conversion_value},false")
    bands = [
        band(game, v, v * w, v * w + w)
        for game, w in band_widths.items()
        for v in range(64)
    ]
    source = write_source(
        tmp_path,
        postback_files=[
            make_postback_file("first", records),
            make_postback_file("copy", records[::2]),
        ],
        conversion_bands=bands,
    )
    rows = queries.privacy_postback_revenue_estimate(spark, source).collect()
    estimates = {
        f"{row.game_code} {row.campaign}": row.blended_revenue_usd for row in rows
    }
    assert estimates == pytest.approx(expected, rel=0.05)


def test_blended_revenue_adds_unattributed_postbacks_to_first_week_billing(
    spark, tmp_path
):
    def make_login(user_id: int, game: str, platform: str = "ios") -> dict:
        payload = json.dumps({"user_id": user_id, "af_fid": user_id})
        base_row = dict(
            report="r", report_date=day(0), event_name="af_login", media_source="net"
        )
        return dict(
            base_row,
            game_code=game,
            platform=platform,
            event_value=payload,
            campaign="c",
        )

    def make_topup(trans_id: int, account: int, game: str, offset: int) -> dict:
        base_row = dict(
            trans_id=trans_id, account_id=account, game_code=game, topup_amount=3
        )
        return dict(
            base_row, os_type=2, topup_date=day(offset), loaded_at=timestamp_at(9)
        )

    records = [
        "1,a,net,c,1,true",
        "2,a,net,c,2,false",
        ",a,net,c,,false",
        ",a,net,c,,false",
    ]
    records += [
        "3,bandless,net,c,1,true",
        "4,bandless,net,c,1,false",
        "5,,net,c,1,false",
    ]
    payments = [(1, "a", 6), (1, "a", 7), (2, "a", 0), (3, "bandless", 0)]
    source = write_source(
        tmp_path,
        app_events=[
            make_login(1, "a"),
            make_login(2, "a", "android"),
            make_login(3, "bandless"),
        ],
        topups=[
            make_topup(trans_id, *payment) for trans_id, payment in enumerate(payments)
        ],
        games=[dict(game_code=game, is_web=0) for game in ("a", "bandless")],
        exchange_rates=[dict(currency="VND", rate_date=day(0), usd_per_unit=0.004)],
        conversion_bands=[band("a", 1, 1.0, 3.0), band("a", 2, 10.0, None)],
        postback_files=[make_postback_file("first", records)],
    )
    result_df = queries.privacy_postback_revenue_estimate(spark, source)
    metric_columns = (
        "postbacks",
        "postback_revenue_usd",
        "attributed_revenue_usd",
        "blended_revenue_usd",
    )
    expected = [("a", 3, 18.0, 6.0, 18.0), ("bandless", 2, 12.0, 6.0, 12.0)]
    assert_same_rows(
        collect_sorted_rows(result_df, "game_code", *metric_columns), expected
    )
