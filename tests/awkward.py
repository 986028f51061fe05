"""Small synthetic raw tables with a high density of edge cases.

Values are drawn from small sets, so ties, duplicates, nulls, blanks and boundary timestamps occur
in every combination. All data is synthetic, including the malformed JSON and irregular CSV.
"""

import json
import random
from datetime import timedelta

from tests.support import timestamp_at, day

DAYS = (0, 1, 5, 6, 7, 14, 15, 21, 22, 30, 33, 36)
REPORT_DAYS = (0, 6, 34)
SPECIAL_CHARS_GAME_CODE = "a b/c=d%41*:{x,y}[é]+#?\\"

GAMES = [
    dict(
        game_code="alpha",
        android_app_id="a",
        ios_app_id="i",
        is_web=1,
        web_bundle_id="site",
    ),
    dict(
        game_code="007",
        android_app_id="",
        ios_app_id=None,
        is_web=1,
        web_bundle_id="site",
    ),
    dict(
        game_code=SPECIAL_CHARS_GAME_CODE,
        android_app_id="o",
        ios_app_id="p",
        is_web=0,
        web_bundle_id="other",
    ),
]
GAMES = [{**game, "connector": "north"} for game in GAMES] + [
    dict(game_code="idle", is_web=1)
]

VIP_TIERS = [
    dict(game_code=game, tier=tier, min_revenue=revenue)
    for game, tier, revenue in [
        ("alpha", 1, 500),
        ("alpha", 2, 5_000),
        ("alpha", 7, 4_000),
        ("alpha", 9, 50_000),
        ("007", 1, -1_000),
    ]
]

GEO_CODES = [
    dict(kind=kind, country_code=country, code=code, name=name)
    for kind, country, code, name in [
        ("continent", "", "NA", "North America"),
        ("country", "", "NA", "Namibia"),
        ("country", "", "VN", "Vietnam"),
        ("country", "VN", "US", "Misfiled"),
        ("state", "VN", "HN", "Hanoi City"),
        ("state", "NA", "HN", "Hardap"),
        ("state", "Vietnam", "SG", "Saigon"),
        ("state", "VN", "Djak", "Never looked up"),
    ]
]

EXCHANGE_RATES = [
    dict(currency=currency, rate_date=day(offset), usd_per_unit=rate)
    for currency, offset, rate in [
        ("EUR", 0, 1.25),
        ("VND", 1, 2**-10),
        ("VND", 5, 0.0),
        ("VND", 6, float("nan")),
        ("VND", 7, 2**-8),
        ("VND", 14, float("inf")),
        ("VND", 21, 2**-9),
        ("VND", 30, -1.0),
    ]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "Ünï 🎮",
    "#x",
]
MEDIA_SOURCES = [
    None,
    "",
    "null",
    "unknown",
    "unknown",
    "unknown",
    "net_a",
    "net_b",
    "Net_A",
    "organic",
]
LABELS = [None, "", "nan", "null", "spring", "🎮", "\N{FULLWIDTH TILDE}"]
MISSING_VALUES = [None, "", "null", "unknown"]

APP_EVENT_NAMES = [
    *["af_registration", "af_login", "af_pay_success", "af_tutorial_completed"] * 4,
    *["af_lev_1", "af_lev_2", "af_lev_007", "af_lev_999999999"] * 2,
    *(
        "af_play_now",
        "af_play_game",
        "af_login_fail",
        "af_web_login",
        "af_h5_login_fail",
    ),
    *("af_start_iap", "af_pay_fail", "af_pay_notyet_success", "af_h5_start_iap"),
    *(
        "af_h5_pay_success",
        "af_h5_pay_notyet_success",
        "af_vip_level_2",
        "af_vip_levelup",
    ),
    *(
        "af_lev_",
        "af_lev_3\n",
        "af_lev_1234567890",
        "af_lev_٣",
        "afxlevx1",
        "AF_LOGIN",
        "",
        None,
    ),
]
WEB_EVENT_NAMES = [
    *["af_registration", "af_web_registration", "af_login"] * 3,
    *(
        "af_h5_play_game",
        "af_h5_tutorial_complete",
        "af_h5_tutorial_completed",
        "af_login_fail",
    ),
    *(
        "af_h5_lev_2",
        "af_h5_lev_5",
        "af_h5_lev_max",
        "af_h5_vip_level_1",
        "af_retention_7",
    ),
    *(
        "purchase",
        "web_purchase_alpha",
        "web_start_iap_007",
        "web_purchase_",
        "page_view",
        None,
    ),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        '"{}"',
        "not json",
        '{"af_fid":"1","user_id":"1',
    ),
    *(
        '{"af_fid":"1","user_id":"1"} x',
        '{"af_fid":"1"}}',
        '{"af_fid":"1"},{"af_fid":"2"}',
    ),
    *(
        "{'af_fid':'1'}",
        '[{"af_fid":"1"}]',
        '{"af_fid":"1","note":"raw\nbreak"}',
        '{"AF_FID":1}',
    ),
    *(
        '{"af_fid":"1","user_id":"1"}],"x":[1',
        '1],"items":[{"af_fid":"1","user_id":"1"}',
    ),
    '{"a/b":"","a":{"b":1,"c":{},"d":{"e":{},"f":[{"g":1}]}},"":{"":null},"h":"{broken"}',
]
METRIC_STRINGS = [
    None,
    "",
    "N/A",
    "1,204",
    "7",
    "7",
    "+3",
    "-2",
    "1.5",
    " 4",
    "1e3",
    "4\n",
    "99999999999",
]
CELLS = [
    "",
    "7",
    "00120",
    "-1.5",
    "TRUE",
    "2025-13-40",
    "2025-03-09 02:30:00",
    " x ",
    "a\\",
    "Đêm",
]
QUOTED_CELLS = [
    '""',
    '"a,b"',
    '"say ""hi"""',
    '"one\n\ntwo"',
    '"cr\r\n"',
    '"\\"',
    '"12"',
]
HEADERS = [
    "Adset ID",
    "Adset Id",
    "adset_id",
    '"Store, Région"',
    " Cost ",
    "ΟΔΟΣ",
    "_file_id",
]


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def game(self) -> str:
        return self.pick(
            "alpha", "alpha", "alpha", "alpha", "007", SPECIAL_CHARS_GAME_CODE, ""
        )

    def account(self) -> int:
        return self.pick(1, self.randint(2, 12), self.randint(2, 60))

    def device(self) -> str | None:
        return self.pick(*[f"d{self.account()}"] * 8, self.choice(MISSING_VALUES))

    def time(self):
        if self.random() < 0.08:
            return None
        minutes = self.pick(90, 120, 150, 180, 181)
        micros = self.pick(0, 0, 0, 1, 500_000)
        return timestamp_at(
            self.pick(-1, 5, 6, 6, 7), minutes=minutes, microseconds=micros
        )

    def encode(self, obj: dict):
        return json.dumps(
            obj, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )

    def payload(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)

        def make_fields(prefix: str, user_key: str) -> dict:
            account = self.account()
            fields = {
                user_key: self.pick(
                    *[account, str(account)] * 4, self.choice(MISSING_VALUES)
                )
            }
            for name in ("server_id", "server_name", "character_id", "mobile_carrier"):
                fields[prefix + name] = self.choice([*EDGE_CASE_TEXTS, 12])
            fields[prefix + "login_method"] = self.pick(
                None, "", "Mail", "mail", "UNKNOWN"
            )
            return {key: value for key, value in fields.items() if self.random() < 0.85}

        def encode_nested(obj: dict):
            return self.pick(
                obj, self.encode(obj), self.encode(obj), self.encode(obj)[:-1]
            )

        content = {
            **make_fields("", "user_id"),
            "af_extra_data": encode_nested(make_fields("", "user_id")),
        }
        return self.encode(
            {
                **make_fields("", "user_id"),
                **make_fields("af_", "af_fid"),
                "af_content": encode_nested(content),
                "af_ext": encode_nested(make_fields("", "user_id")),
                "af_order_id": self.pick(
                    None, "", self.randint(1, 40), str(self.randint(1, 40))
                ),
                "af_package_id": self.choice(LABELS),
                "af_signup_method": self.choice(EDGE_CASE_TEXTS),
            }
        )

    def report_line(self, *reports: str) -> dict:
        return dict(
            game_code=self.game(),
            report=self.choice(reports),
            report_date=day(self.choice(REPORT_DAYS)),
            platform=self.pick("android", "android", "ios", "ios", "pc"),
            attributed_touch_time=self.time(),
            event_time=self.time(),
            event_revenue_currency=self.pick(None, "", "VND"),
            partner=self.choice(LABELS),
            media_source=self.choice(MEDIA_SOURCES),
            campaign=self.choice(LABELS),
            adset=self.choice(LABELS),
            cost_value=self.pick(None, float("nan"), 0.25),
            country_code=self.pick(None, "", "VN", "NA", "US", "Vietnam", "vn", "🎮🎮"),
            state=self.pick(
                None, "", "HN", "SG", "Djak", "Djong Nai Province", "Han Cityoi"
            ),
            city=self.choice(EDGE_CASE_TEXTS),
            ip=self.pick(None, "", "10.0.0.1", "10.0.0.2"),
            carrier=self.pick(
                None, "", "VN MobiFone", "vn mobifone", "VN VINAPHONE", "SÓNG"
            ),
            device_id=self.device(),
            advertising_id=self.pick(None, "", "0000", "ad"),
        )

    def app_event(self) -> dict:
        return dict(
            self.report_line(
                *["in_app_events_report"] * 7, "organic_in_app_events_report"
            ),
            install_time=self.time(),
            event_name=self.choice(APP_EVENT_NAMES),
            event_value=self.payload(),
            event_revenue=self.pick(None, float("nan"), 500.0, 2500.0, 0.5),
            region=self.pick(None, "", "NA", "XX", "Asia"),
            customer_user_id=self.pick(
                str(self.account()), self.choice(MISSING_VALUES)
            ),
            is_retargeting=self.pick(
                None, "true", "FALSE", "True", " true", "t", "1", "true\n"
            ),
        )

    def app_install(self) -> dict:
        reports = (
            "organic_installs_report",
            "uninstall_events_report",
            "x_in_app_events",
        )
        row = self.report_line(*["installs_report"] * 4, *reports)
        row |= dict(idfa=self.pick(None, "", "fa"), idfv=self.pick(None, "", "fv"))
        return row | {
            f"contributor_{n}_media_source": self.choice(MEDIA_SOURCES)
            for n in (1, 2, 3)
        }

    def web_event(self) -> dict:
        event_time = f"{self.time() or timestamp_at(0):%Y-%m-%d %H:%M:%S}" + self.pick(
            "", ".250", ".000 UTC"
        )
        invalid_times = (
            None,
            "",
            "Invalid Date",
            "0000-00-00 00:00:00",
            "2025-02-30 01:00:00",
            "2025-03-09",
        )
        return dict(
            connector=self.pick(*["north"] * 9, "south"),
            drop_date=day(self.choice(REPORT_DAYS)),
            bundle_id=self.pick(*["site"] * 7, "other", "", None),
            event_time=self.pick(*[event_time] * 4, self.choice(invalid_times)),
            event_name=self.choice(WEB_EVENT_NAMES),
            event_value=self.payload(),
            event_revenue=self.pick(None, float("nan"), 2.0),
            customer_user_id=self.pick(
                str(self.account()), self.choice(MISSING_VALUES)
            ),
            web_id=self.pick(self.device(), "", None),
            device_id=self.pick(self.device(), "null"),
            idfa=self.choice(MISSING_VALUES),
            media_source=self.choice(MEDIA_SOURCES),
            campaign=self.choice(LABELS),
            event_url=self.choice(EDGE_CASE_TEXTS),
        )

    def extracts(
        self, id_column: str, date_column: str, num_ids: int, make_details
    ) -> list[dict]:
        """Generate up to three versions per ID. Updates may change any column, even the date."""
        rows = []
        for record_id in range(1, num_ids + 1):
            offset = self.choice(DAYS)
            for hours in self.sample(
                [0, 24, 26, 48, 96, 215, 216, 400], self.pick(1, 1, 2, 3)
            ):
                row = {
                    id_column: record_id,
                    "account_id": self.pick(*[self.account()] * 9, None),
                    "game_code": self.pick(*[self.game()] * 9, None, "ALPHA"),
                    "os_type": self.pick(None, 0, 1, 1, 2, 3, 9),
                    date_column: day(self.pick(*[offset] * 4, self.choice(DAYS))),
                    "loaded_at": timestamp_at(offset, hours=hours),
                }
                rows += [row | make_details()] * self.pick(1, 1, 2)
        self.shuffle(rows)
        return rows

    def topup_details(self) -> dict:
        return dict(
            os_name=self.pick(None, "IOS", "iOS"),
            package_id=self.pick(None, "", "gems"),
            topup_desc=self.choice(EDGE_CASE_TEXTS),
            topup_amount=self.pick(None, -5, 0, 1, 5, 9, 100),
        )

    def partner_line(self) -> dict:
        pull_offset = self.pick(6, 7, 8)
        metric_columns = (
            "impressions",
            "clicks",
            "ctr",
            "installs",
            "sessions",
            "total_cost",
            "roi",
        )
        return dict(
            game_code=self.game(),
            platform=self.pick("android", "android", "ios", "pc"),
            pull_date=day(pull_offset),
            report_date=self.pick(
                None, *(day(pull_offset - lag) for lag in (-1, 0, 1, 2, 2, 3))
            ),
            partner=self.pick(None, ""),
            media_source=self.pick(None, "", "Organic", "organic", "unknown", "net_a"),
            campaign=self.pick(None, "spring", 'a,"b"\n'),
            **{name: self.choice(METRIC_STRINGS) for name in metric_columns},
        )

    def cohort_line(self) -> dict:
        return dict(
            game_code=self.game(),
            pulled_at=timestamp_at(self.pick(8, 9)),
            cohort_day=self.pick(None, day(6), day(7)),
            media_source=self.pick(None, "", "nan", "unknown", "Organic", "organic"),
            campaign=self.choice(LABELS),
            adset_name=self.pick(None, "", "nan", "unknown"),
            users=self.pick(None, float("nan"), 2.9, -2.9),
            cost=self.pick(None, float("nan"), 1.5, 3.0),
        )

    def feed_file(self) -> dict:
        header = self.sample(HEADERS, self.randint(1, 4))
        cells = self.sample(CELLS + QUOTED_CELLS, 2)
        lines = [",".join(header)]
        for _ in range(self.randint(0, 4)):
            num_fields = len(header) + self.pick(0, 0, 0, -1, 1)
            lines += [",".join(self.choices(cells, k=num_fields))] * self.pick(1, 1, 2)
        newline = self.pick("\n", "\r\n")
        body = (
            self.pick("", "\N{BYTE ORDER MARK}", newline)
            + newline.join(lines)
            + self.pick("", newline, newline * 2)
        )
        offset = self.pick(4, 5, 7)
        return dict(
            connector=self.pick("north", "north", "else/where"),
            feed=self.pick("cohorts", "12"),
            drop_date=day(offset),
            arrived_at=timestamp_at(offset + 2, microseconds=self.pick(0, 1, 1, 1)),
            body=self.pick(*[body] * 8, "", "\N{BYTE ORDER MARK}\r\n"),
        )

    def character(self) -> dict:
        game = self.game()
        return dict(
            character_id=self.pick(None, *range(12)),
            game_code=game,
            snapshot_date=day(self.pick(0, 2, 7 if game == "alpha" else 5)),
            account_id=self.pick(None, self.account(), self.account()),
            character_name=self.choice(EDGE_CASE_TEXTS),
            level=self.pick(None, 1, 2, 3),
            is_banned=self.pick(None, False, False, True),
            combat_power=self.pick(None, float("nan")),
            created_at=self.pick(None, timestamp_at(6)),
            last_active_at=timestamp_at(6) + timedelta(microseconds=game == "alpha"),
        )

    def resent(self, rows: list[dict], date_column: str) -> list[dict]:
        duplicates = self.choices(rows[:30], k=len(rows) // 10)
        rows = rows + [
            row | {date_column: day(self.choice(REPORT_DAYS))} for row in duplicates
        ]
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return dict(
        games=GAMES,
        vip_tiers=VIP_TIERS,
        geo_codes=GEO_CODES,
        exchange_rates=EXCHANGE_RATES,
        app_events=generator.resent(
            [generator.app_event() for _ in range(1200)], "report_date"
        ),
        app_installs=generator.resent(
            [generator.app_install() for _ in range(500)], "report_date"
        ),
        web_events=generator.resent(
            [generator.web_event() for _ in range(600)], "drop_date"
        ),
        account_logins=generator.extracts("log_id", "login_date", 500, dict),
        topups=generator.extracts(
            "trans_id", "topup_date", 200, generator.topup_details
        ),
        partner_reports=[generator.partner_line() for _ in range(500)],
        cohort_exports=[generator.cohort_line() for _ in range(400)],
        feed_files=[generator.feed_file() for _ in range(60)],
        cms_characters=[generator.character() for _ in range(80)],
    )
