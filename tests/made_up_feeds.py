"""Feed builders for tests. All data is synthetic, including the deliberately corrupted values."""

import json
import os
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.channels import CONDITIONS
from touchledger.operators.listings import IMAGE_FIELDS, TEXT_FIELDS
from touchledger.sources import schemas
from touchledger.sources.scratch import create_literal_df

Rows = Sequence[Mapping[str, object]]

_LONG = pa.int64()
_DAY = pa.date32()
_TIME = pa.timestamp("us")


def _texts(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_EXPORT_FIELDS = {"load_seq": _LONG, "export_day": _DAY}
_REQUEST_FIELDS = {"snapshot_day": _DAY, "error_code": pa.int32()}
_AD_FIELDS = {
    **dict.fromkeys(("ad_id", "campaign_id", "ad_group_id"), _LONG),
    **_texts("ad_state", "status", "ad_type"),
    "text_ad": pa.struct(_texts(*TEXT_FIELDS)),
    "dynamic_text_ad": pa.struct(_texts("body")),
}
_FEED_SCHEMAS = {
    "tracker_visits": _EXPORT_FIELDS | _texts(*schemas.VISIT_FIELDS),
    "tracker_hits": _EXPORT_FIELDS | _texts(*schemas.HIT_FIELDS),
    "ad_cost_reports": _EXPORT_FIELDS | _texts(*schemas.AD_COST_FIELDS),
    "keyword_cost_reports": _EXPORT_FIELDS | _texts(*schemas.KEYWORD_COST_FIELDS),
    "visitor_params": _texts("client_id", "param_key", "param_value")
    | {"seen_day": _DAY, "arrived_day": _DAY},
    "user_docs": _texts("account_id", "platform", "referrer")
    | {"created_at": _TIME, "affiliate_settings": pa.struct(_texts("ref_code"))},
    "payment_docs": _texts("payment_id", "account_id", "status", "provider")
    | {"dump_day": _DAY, "amount": pa.float64(), "created_at": _TIME},
    "ad_pages": _REQUEST_FIELDS
    | {"page_id": _LONG, "ads": pa.list_(pa.struct(_AD_FIELDS))},
    "ad_lookups": _REQUEST_FIELDS
    | {"lookup_id": _LONG, "asked_ids": pa.list_(_LONG), "found_ids": pa.list_(_LONG)},
    "image_pages": {"page_id": _LONG, "snapshot_day": _DAY} | _texts("body"),
    "channel_rules": {"priority": _LONG, "needs_referrer": pa.bool_()}
    | _texts("channel", *CONDITIONS),
    "loader_logs": _texts("log_id", "line_text") | {"line_no": _LONG},
}


def append_feed_file(folder: Path, feed: str, rows: Rows) -> None:
    """Append a Parquet file to a feed. Fields missing from a row are written as null."""
    feed_dir = folder / f"{feed}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), pa.schema(_FEED_SCHEMAS[feed]))
    pq.write_table(
        table, feed_dir / f"part-{len(list(feed_dir.iterdir())):03d}.parquet"
    )


def write_feeds(folder: Path, feeds: Mapping[str, Rows]) -> str:
    """Write all twelve feeds to ``folder``. Feeds missing from ``feeds`` are written empty."""
    for feed in _FEED_SCHEMAS:
        append_feed_file(folder, feed, feeds.get(feed, []))
    return str(folder)


def corrupt_files(folder: Path | str) -> None:
    """Corrupt every file under ``folder``, preserving sizes and timestamps so that only a read can detect it."""
    for file in (path for path in Path(folder).rglob("*") if path.is_file()):
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_feed_df(spark: SparkSession, feed: str, rows: Rows) -> DataFrame:
    """Build an in-memory DataFrame from ``rows`` using the feed's schema."""
    return create_literal_df(spark, rows, schemas.FEED_SCHEMAS[feed])


def generate_edge_case_feeds(seed: int) -> dict[str, Rows]:
    """Generate random low-cardinality feeds with frequent duplicate keys, timestamp ties and boundary values."""
    generator = _FeedGenerator(seed)
    return {
        "tracker_visits": generator.export(900, generator.visit),
        "tracker_hits": generator.export(120, generator.hit),
        "ad_cost_reports": generator.export(250, generator.cost),
        "keyword_cost_reports": generator.export(250, generator.cost),
        "visitor_params": [generator.parameter() for _ in range(130)],
        "user_docs": [generator.user(account_id) for account_id in _ACCOUNTS],
        "payment_docs": [
            generator.payment(n, day)
            for day in _EXPORT_DAYS
            for n in range(160)
            if generator.random() < 0.8
        ],
        "ad_pages": generator.ad_pages(),
        "ad_lookups": [generator.lookup(n) for n in range(30)],
        "image_pages": [generator.image_page(n) for n in range(24)],
        "channel_rules": generator.rules(),
        "loader_logs": generator.log_lines(),
    }


_ACCOUNTS = [f"{n:024x}" for n in range(24)] + [
    "a",
    "b",
    "a|b",
    "h_7",
    "c_client31",
    "é",
    "😀",
    "￿",
    "undefined",
]
_CLIENTS = [f"client{n}" for n in range(45)]
_CODES = [
    "SPRING",
    " SPRING\t",
    " autumn　",
    "spring",
    " ",
    "",
    None,
    None,
    _ACCOUNTS[2],
    "two words",
]
_DAYS = [
    "08-30",
    "08-31",
    "09-01",
    "09-02",
    "09-09",
    "10-01",
    "10-02",
    "10-19",
    "10-20",
    "11-01",
    "11-02",
    "11-03",
]
_DAYS += ["11-16", "11-17", "11-23", "11-24", "11-29", "11-30", "12-01"]
_CLOCK_TIMES = [
    "00:00:00",
    "01:00:00",
    "02:00:00",
    "02:30:00",
    "12:00:00",
    "23:00:00",
    "23:59:59",
]
_EXPORT_DAYS = [date(2025, 9, 20), date(2025, 11, 24), date(2025, 12, 1)]
_SNAPSHOT_DAYS = [
    date(2024, 12, 30),
    *(date(2025, 9, 1) + timedelta(weeks=n) for n in range(14)),
]
_MISSING_VALUES = [None, "", "nan"]
_INVALID_TIMESTAMPS = [
    "2025-11-31 10:00:00",
    "2025-9-1 1:00:00",
    "2025-09-01T10:00:00",
    "2025-09-01",
    "2025-09-01 10:00:00\n",
]
_INVALID_TIMESTAMPS += [
    "2025-09-01 10:00:60",
    " 2025-09-01 10:00:00",
    "0000-01-01 00:00:00",
    "2025-03-09 02:30:00",
]
_EDGE_CASE_NUMBERS = [
    "3.0",
    "-2",
    "007",
    "-0",
    "1.5",
    "+1",
    " 1",
    "1 ",
    "1e3",
    "--",
    "٣",
    "40000",
    "3000000000",
    "9" * 20,
]
_TRAFFIC_SOURCE_VALUES = {
    "traffic_type": [
        "direct",
        "direct",
        "direct",
        "internal",
        "organic",
        "ad",
        "Direct",
    ],
    "ref_domain": ["own.example", "other.example", *_MISSING_VALUES, *_MISSING_VALUES],
    "utm_source": ["seek", "Seek", "it's", *_MISSING_VALUES, *_MISSING_VALUES],
    "utm_medium": ["cpc", "mail"],
    "utm_campaign": ["old_1", "old_2", "old_02", "old_3\n", "plain", "_4"],
    "utm_content": ["blue", *_MISSING_VALUES],
    "utm_term": ["shoes", *_MISSING_VALUES],
    "platform_type": [
        "Search",
        "Context",
        "search",
        *_MISSING_VALUES,
        *_MISSING_VALUES,
    ],
    "targeting": ["shoes", "shoes (ad display criteria)", "Autotargeting", "hats"],
    "click_campaign_id": ["1", "3", "03", "99"],
    "click_campaign_name": ["as clicked"],
    "banner_id": ["0", "1", "2", "3", "4", "04", "--"],
    "banner_name": ["banner"],
}


class _FeedGenerator(random.Random):
    def usually(
        self,
        common: Sequence,
        rare: Sequence = tuple(_MISSING_VALUES),
        rare_probability: float = 0.12,
    ) -> object:
        return self.choice(rare if self.random() < rare_probability else common)

    def moment(self) -> str:
        return f"2025-{self.choice(_DAYS)} {self.choice(_CLOCK_TIMES)}"

    def utc_moment(self) -> datetime | None:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return self.usually(
            [datetime.fromisoformat(self.moment()) - timedelta(hours=3) + jitter],
            [None],
            0.05,
        )

    def number(self, upper_bound: int) -> str | None:
        return self.usually(
            [str(self.randrange(upper_bound))], _EDGE_CASE_NUMBERS + _MISSING_VALUES
        )

    def export(self, num_rows: int, make_row) -> Rows:
        """Generate export rows, most in the export scheduled for their day and some in another, usually earlier, one."""
        rows = []
        for load_seq in self.sample(range(num_rows), num_rows):
            timestamp = self.moment()
            scheduled_index = next(
                n for n, day in enumerate(_EXPORT_DAYS) if timestamp[:10] <= str(day)
            )
            alternate_days = (
                _EXPORT_DAYS
                if timestamp[9] == "2"
                else _EXPORT_DAYS[: scheduled_index + 1]
            )
            export_day = self.usually(
                [_EXPORT_DAYS[scheduled_index]], alternate_days, 0.4
            )
            rows.append(
                {"load_seq": load_seq, "export_day": export_day, **make_row(timestamp)}
            )
        return rows

    def visit(self, timestamp: str) -> dict:
        visit = self._visit_without_goals(timestamp)
        rng = random.Random(repr(visit))
        times = [
            f"'{time}'"
            for time in (timestamp, "2025-10-01 00:00:07", *_INVALID_TIMESTAMPS[:3])
        ]
        goal_ids = ",".join(rng.choices(["1", "1", "2", " 2", ""], k=rng.randrange(4)))
        goal_times = ",".join(
            rng.choices(
                [*times, *times[:2], timestamp, f"'{timestamp}'\n"], k=rng.randrange(5)
            )
        )
        malformed = rng.choice([None, "[", "1,2", "[1"])
        visit["goal_ids"] = f"[{goal_ids}]" if rng.random() < 0.9 else malformed
        return visit | {"goal_times": f"[{goal_times}]" if goal_times else malformed}

    def _visit_without_goals(self, timestamp: str) -> dict:
        return {
            "visit_id": self.usually(
                [str(self.randrange(2000))], ["", "nan", "18446744073709551615"], 0.02
            ),
            "date_time": self.usually(
                [timestamp], _INVALID_TIMESTAMPS + _MISSING_VALUES, 0.05
            ),
            "client_id": self.usually(_CLIENTS + _CLIENTS[:1] * 20),
            "user_hash": self.usually(_MISSING_VALUES, ["7", "8", "9" * 80], 0.3),
            "ref_from": self.usually(
                _MISSING_VALUES, ["SPRING", "autumn", " SPRING", *_ACCOUNTS[:4]]
            ),
            **{
                field: self.number(9)
                for field in ("page_views", "duration", "time_zone")
            },
            **{
                field: self.number(3)
                for field in (
                    "is_new_client",
                    "bounce",
                    "device",
                    "cookies_on",
                    "scripts_on",
                )
            },
            **{
                field: self.usually(["North", "north", "Süd"])
                for field in ("country", "city", "browser", "os_name")
            },
            "browser_language": self.usually(["ru", "en", "de"]),
            "start_url": self.usually(
                ["https://shop.example/"], ['say "hi"\tthere', "two\nlines", " padded "]
            ),
            "hit_ids": self.usually(
                [str([self.randrange(60) for _ in range(self.randrange(4))])],
                ["[1,01,x2", None],
            ),
            **{
                f"{side}_{field}": self.usually(values)
                for side in schemas.ATTRIBUTION_SIDES
                for field, values in _TRAFFIC_SOURCE_VALUES.items()
            },
        }

    def hit(self, timestamp: str) -> dict:
        return {
            "hit_id": str(self.randrange(60)),
            "date_time": self.usually(
                [timestamp], _INVALID_TIMESTAMPS + _MISSING_VALUES
            ),
            "is_page_view": self.number(2),
            "not_bounce": self.number(2),
        }

    def cost(self, timestamp: str) -> dict:
        return {
            "report_date": self.usually(
                [timestamp[:10]],
                ["2025-02-30", "2025-9-1", timestamp, *_MISSING_VALUES],
                0.06,
            ),
            "campaign_id": self.usually(
                [self.number(5)], [str(self.randrange(100, 200))]
            ),
            "campaign_name": self.usually(["Autumn", "Winter", "a|b", "a"]),
            "ad_group_name": self.usually(["c", "b|c"]),
            "ad_id": self.usually(["0", "1", "2", "3", "4", "--"]),
            "criterion": self.usually(["shoes", "hats", "---autotargeting"]),
            "criterion_type": self.usually(["KEYWORD"]),
            "impressions": self.number(3),
            "click_count": self.number(4),
            "cost_micros": self.usually(
                [self.number(90_000_000)], ["0", "50", "150", "-150", "149"], 0.3
            ),
        }

    def parameter(self) -> dict:
        client_index = self.randrange(30)
        seen_day = self.usually(
            [date.fromisoformat(self.moment()[:10])],
            [date(2024, 12, 31), date(2025, 12, 2)],
        )
        return {
            "client_id": self.usually([_CLIENTS[client_index]]),
            "param_key": self.usually(["UserID"], ["userid", "UserID ", None]),
            "param_value": self.usually(
                [_ACCOUNTS[(client_index * 2 + 1) % len(_ACCOUNTS)]],
                _ACCOUNTS + _MISSING_VALUES,
                0.3,
            ),
            "seen_day": seen_day,
            "arrived_day": seen_day
            + timedelta(days=self.choice([-1, 0, 0, 1, 5, 6, 20])),
        }

    def user(self, account_id: str) -> dict:
        return {
            "account_id": account_id,
            "created_at": self.utc_moment(),
            "platform": self.usually(["web", "app"]),
            "referrer": self.usually(
                _ACCOUNTS[:12], [None, "", "gone", account_id], 0.35
            ),
            "affiliate_settings": self.usually(
                [{"ref_code": self.choice(_CODES)}], [None]
            ),
        }

    def payment(self, index: int, dump_day: date) -> dict:
        return {
            "payment_id": _ACCOUNTS[index] if index < 5 else f"payment{index}",
            "dump_day": dump_day,
            "account_id": self.usually(_ACCOUNTS + _ACCOUNTS[1:2] * 15),
            "amount": self.usually(
                [self.randrange(1, 400) / 4],
                [None, 0.0, -5.0, float("nan"), float("-inf")],
            ),
            "status": self.usually(
                ["approved", "approved", "declined", "created", "Approved"]
            ),
            "provider": self.usually(["card"]),
            "created_at": self.utc_moment(),
        }

    def ad_pages(self) -> Rows:
        """Generate snapshots in which ads change, disappear and reappear. Some snapshots are truncated or fail."""
        ads = {ad_id: self.ad(ad_id) for ad_id in range(1, 21)}
        pages = []
        for day in _SNAPSHOT_DAYS:
            for ad_id, ad in ads.items():
                changed_fields = self.sample(list(ad), self.choice([0, 0, 1, 3]))
                ads[ad_id] = ad | {
                    field: value
                    for field, value in self.ad(ad_id).items()
                    if field in changed_fields
                }
            listed_ads = self.sample(
                list(ads.values()), self.choice([0, 6, 14, 15, 16, 16, 17, 18])
            )
            duplicates = [self.ad(ad["ad_id"]) for ad in listed_ads[:2]]
            for page in (
                listed_ads[:8] + duplicates[:1],
                listed_ads[8:] + [None, self.ad(None)],
                duplicates,
                None,
            ):
                error_code = self.usually([None], [0, 500], 0.02)
                pages.append(
                    {
                        "page_id": len(pages),
                        "snapshot_day": day,
                        "error_code": error_code,
                        "ads": page,
                    }
                )
        return pages

    def ad(self, ad_id: int | None) -> dict:
        return {
            "ad_id": ad_id,
            **{
                field: self.choice([1, 2, 3, None])
                for field in ("campaign_id", "ad_group_id")
            },
            **{
                field: self.choice(["ON", "OFF", "", None])
                for field in ("ad_state", "status")
            },
            "ad_type": self.usually(
                ["TEXT_AD"], ["DYNAMIC_TEXT_AD", "IMAGE_AD", "", None], 0.3
            ),
            "text_ad": self.usually(
                [{field: self.usually(["one", "two", "три"]) for field in TEXT_FIELDS}],
                [None],
            ),
            "dynamic_text_ad": self.usually(
                [{"body": self.usually(["dynamic"])}], [None]
            ),
        }

    def lookup(self, lookup_id: int) -> dict:
        return {
            "lookup_id": lookup_id,
            "snapshot_day": self.usually(_SNAPSHOT_DAYS, [date(2025, 10, 1)]),
            "error_code": self.usually([None], [500], 0.06),
            "asked_ids": self.usually(
                [self.sample([None, *range(1, 23)], 14)], [None, []]
            ),
            "found_ids": self.usually(
                [self.sample([None, *range(1, 23)], 3)], [None, []]
            ),
        }

    def image_page(self, page_id: int) -> dict:
        images = [
            {
                field: self.usually(["one", "two", "три", 'a "b"'])
                for field in IMAGE_FIELDS
                if self.random() < 0.9
            }
            for _ in range(3)
        ]
        body = json.dumps({"result": {"AdImages": [*images, None]}})
        empty_bodies = ["{}", '{"result": {"error": 1}}', '{"result": null}']
        invalid_bodies = [
            None,
            "",
            body[:-9],
            body + " x",
            "[]",
            "null",
            '{"error": null}',
            "{'result': {}}",
        ]
        return {
            "page_id": page_id,
            "snapshot_day": self.choice(_SNAPSHOT_DAYS),
            "body": self.usually(
                [body, f" {body}\n"], empty_bodies + invalid_bodies, 0.4
            ),
        }

    def rules(self) -> Rows:
        rule_specs = [
            ("referral", {"needs_referrer": True}),
            ("ad_platform_search", {"platform_type": "Search"}),
            ("ad_platform_network", {"platform_type": "Context"}),
            ("ad_platform", {"utm_source": "seek", "utm_medium": "cpc"}),
            ("shadowed", {"utm_source": "seek", "utm_medium": "cpc"}),
            ("o'quoted", {"utm_source": "it's", "utm_term": "shoes"}),
            ("internal", {"ref_domain": "own.example"}),
            (
                "regional",
                {
                    "traffic_type": "organic",
                    "country": "North",
                    "browser_language": "ru",
                },
            ),
            ("organic_search", {"traffic_type": "organic"}),
            ("direct", {"traffic_type": "direct"}),
            ("internal", {"traffic_type": "internal"}),
            ("referred_ad", {"needs_referrer": True, "traffic_type": "ad"}),
            ("dead", {"utm_source": ""}),
            *([("anything_else", {})] if self.random() < 0.3 else []),
        ]
        return [
            {
                "priority": 10 * index - 20,
                "channel": channel,
                "needs_referrer": False,
                **conditions,
            }
            for index, (channel, conditions) in reversed(list(enumerate(rule_specs)))
        ]

    def log_lines(self) -> Rows:
        messages = [
            "[INFO] fine",
            "[ERROR] bad",
            "[ERROR] bad",
            "[WARNING] odd",
            "[INFO] saw [ERROR] and [WARNING]",
        ]
        rare_messages = [
            "[INFO] Sync started",
            "[ERROR] Sync started",
            "[CRITICAL] no",
            "[CRITICAL] [ERROR]",
            "sync started",
        ]
        lines = [
            {
                "log_id": f"log{log_index}",
                "line_no": line_no,
                "line_text": f"{self.moment()} {self.usually(messages, rare_messages, 0.2)}",
            }
            for log_index in range(5)
            for line_no in self.sample(range(-5, 200), 90 if log_index == 0 else 25)
        ]
        return lines + self.sample(lines, 20)
