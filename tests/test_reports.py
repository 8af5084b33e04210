"""Test the report and audit queries on small synthetic inputs against hand-computed results.

The inputs cover edge cases: ties, nulls, duplicates, superseded versions and boundary values.
"""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest

from chartlake.registry import all_queries
from tests import rows as make
from tests.awkward_data import write_tables
from tests.rows import BASE_DATE, at, make_category_json, day, item, values

APRIL, MONDAY = date(2024, 4, 1), day(-5)
LIMIT = 50_000_000_000
MUSIC = [{"id": "01", "snippet_title": "Music", "region": "us"}]
TABLES = {
    "stored": ("stored_statistics", make.stored),
    "flat": ("raw_statistics", make.flat),
    "responses": ("raw_responses", make.responses),
    "files": ("category_files", make.category_files),
}

# Input rows by table, and the expected output rows in sorted order.
Case = tuple[dict[str, list[dict]], list[tuple]]
CASES: dict[str, Callable[[], Case]] = {}


def case(build: Callable[[], Case]) -> Callable[[], Case]:
    """Register a test case. The function name must match the name of the query under test."""
    CASES[build.__name__] = build
    return build


def row(video: str, offset: int | None = 0, views: int = 100, **other) -> dict:
    trending_date = None if offset is None else day(offset)
    return {"video_id": video, "trending_date": trending_date, "views": views} | other


def make_superseded_row(video: str, offset: int = 0, **other) -> dict:
    return row(video, offset, 999, _processed_at=at(-1), **other)


@case
def channel_concentration() -> Case:
    shares = [
        ("a", 60),
        ("a", 40),
        ("A", 100),
        ("c", 200),
        (None, 5),
        ("x", 0),
        ("y", LIMIT + 1),
    ]
    rows = [
        row(f"v{n}", 0, views, channel_title=name)
        for n, (name, views) in enumerate(shares)
    ]
    rows += [row(f"v{n}", 0, 10, channel_title=f"c{n}", region="gb") for n in range(11)]
    rows += [
        row("v", 0, LIMIT, region="ca"),
        make_superseded_row("v0"),
        row("undated", None),
    ]
    return {"stored": rows}, [
        ("ca", APRIL, 1, LIMIT, 1.0, 1.0, 0.0),
        ("gb", APRIL, 11, 110, 10 / 11, 1 / 11, 0.0),
        ("us", APRIL, 3, 400, 1.0, 0.375, 1 / 6),
    ]


@case
def trending_survival() -> Case:
    days = {"a": [0], "b": [0, 0, 1], "c": [0, 2], "d": [2, None]}
    rows = [row(video, offset) for video in days for offset in days[video]]
    expected = [
        ("gb", 1, 1, 1, 0, 0.0),
        ("us", 1, 4, 1, 1, 0.75),
        ("us", 2, 2, 1, 1, 0.375),
    ]
    return {"stored": [*rows, row("a", 1, region="gb")]}, expected


@case
def category_share_trend() -> Case:
    rows = [row("a"), row("a", 6, 300), row("a", 7), row("b", 0, 300, category_id=None)]
    rows += [row("c", 0, -1), make_superseded_row("c"), row("a", 0, 0, region="gb")]
    return {"stored": rows}, [
        ("gb", 1, BASE_DATE, "Music", 0, 0, None, None),
        ("us", None, BASE_DATE, "Unknown", 300, 300, 75.0, None),
        ("us", 1, BASE_DATE, "Music", 100, 100, 25.0, None),
        ("us", 1, day(6), "Music", 300, 400, 400 / 7, None),
        ("us", 1, day(7), "Music", 100, 400, 100.0, 25.0),
    ]


@case
def chart_turnover() -> Case:
    charts = {0: "aba", 1: "bc", 3: "ac", None: "z"}
    return {
        "stored": [row(video, offset) for offset in charts for video in charts[offset]]
    }, [
        ("us", BASE_DATE, 2, 2, 0, 0, 0, 100.0),
        ("us", day(1), 2, 1, 1, 0, 1, 50.0),
        ("us", day(3), 2, 0, 0, 2, 0, 100.0),
    ]


@case
def rising_tags() -> Case:
    tag_counts = [
        (1, "doubled", 2),
        (1, "gap", 3),
        (1, "slow", 2),
        (2, "Doubled", 4),
        (2, "slow", 3),
    ]
    tag_counts += [(2, "few", 2), (3, "few", 2), (8, '"new"', 3), (9, "gap", 3)]
    rows = [
        row(f"{tag}{n}", offset, tags=tag)
        for offset, tag, count in tag_counts
        for n in range(count)
    ]
    return {"stored": rows}, [
        (day(2), "doubled", 4, 2, 5 / 3, False),
        (day(2), "new", 3, 0, 4.0, True),
        (day(9), "gap", 3, 0, 4.0, False),
    ]


@case
def silver_row_accounting() -> Case:
    records = [
        {"video_id": None, "trending_date": ""},
        {"trending_date": "", "views": "-1"},
        {},
    ]
    records += [{"video_id": "w"}, {"video_id": "w", "views": "-1", "region": " US"}]
    records += [{"video_id": "x", "views": None, "record_id": 9}] * 2
    polls = [{"items": [item(), item(views="-1"), None]}]
    expected = [
        ("flat", "us", 7, 1, 1, 1, 2, 1, 1),
        ("nested", "us", 3, 1, 0, 0, 1, 0, 1),
    ]
    return {"flat": records, "responses": polls}, expected


@case
def silver_change_feed() -> Case:
    cutoff = datetime(2024, 3, 9, tzinfo=UTC)
    old = {"_processed_at": cutoff - timedelta(microseconds=1), "title": None}
    new = {"_processed_at": cutoff, "title": None}
    rows = [
        row("same", **old),
        row("same", **new, tags="unwatched"),
        row("untouched", **old),
    ]
    rows += [row("new", **new), row("new", **new), row("undated", None, **new)]
    rows += [row("changed", **old), row("changed", 0, 7, **new | {"title": ""})]
    return {"stored": rows}, [
        ("changed", "us", BASE_DATE, "update", ["title", "views"], 100, 7),
        ("new", "us", BASE_DATE, "insert", [], None, 100),
    ]


@case
def video_lifecycle() -> Case:
    rows = [
        row("v", 0, -5),
        row("v", 1, 90),
        row("v", 3, 90),
        row("v", 4, 0, title=None),
    ]
    expected = ("v", "us", None, "Channel", BASE_DATE, day(4), 4, -5, 0, 90, day(1))
    return {"stored": [*rows, make_superseded_row("v", 4)]}, [expected]


@case
def video_daily_growth() -> Case:
    rows = [row("v"), row("v", 1, 0), row("v", 2, 200, likes=3), row("v", 3, 150)]
    return {"stored": [*rows, make_superseded_row("v", 1)]}, [
        ("v", "us", BASE_DATE, 100, None, None, None, None, None, False),
        ("v", "us", day(2), 200, BASE_DATE, 100, 3, 50.0, 100.0, False),
        ("v", "us", day(3), 150, day(2), -50, -3, -50.0, -25.0, True),
    ]


@case
def trending_streaks() -> Case:
    rows = [row("v"), row("v"), row("v", 1, 70), row("v", 3)]
    expected = [
        ("v", "us", 1, BASE_DATE, day(1), 2, None, -30),
        ("v", "us", 2, day(3), day(3), 1, 1, 0),
    ]
    return {"stored": rows}, expected


@case
def video_metadata_history() -> Case:
    titles = {0: "a", 1: None, 5: None, 6: "a"}
    return {
        "stored": [row("v", offset, title=title) for offset, title in titles.items()]
    }, [
        ("v", "us", 1, "a", "Channel", 1, BASE_DATE, day(1), 1),
        ("v", "us", 2, None, "Channel", 1, day(1), day(6), 2),
        ("v", "us", 3, "a", "Channel", 1, day(6), None, 1),
    ]


@case
def time_to_trend() -> Case:
    rows = [
        row(f"v{lag_days}", lag_days, publish_time="2024-04-20T23:59:59Z")
        for lag_days in (-1, 1, 2, 10)
    ]
    rows += [
        row("x", publish_time="soon"),
        row("x", 1, publish_time="2024-01-01T00:00:00Z"),
    ]
    return {"stored": rows}, [("us", 1, 4, 3.0, 1, 10, 10)]


@case
def engagement_outliers() -> Case:
    likes = [1] * 10 + [3] * 8 + [7, 8]
    rows = [row(f"v{n}", likes=count) for n, count in enumerate(likes)]
    undersized_group = [record | {"region": "gb"} for record in rows[1:]]
    return {"stored": rows + undersized_group}, [
        ("v19", "us", BASE_DATE, 1, 8.0, 2.0, 6 * 0.6745)
    ]


@case
def publish_slot_performance() -> Case:
    sunday = {"publish_time": "2024-04-14T23:30:00Z"}
    monday = "2024-04-15T00:00:00Z"
    rows = [
        row("a", **sunday),
        row("a", 0, 300, region="gb", publish_time=monday),
        row("a", 1),
    ]
    return {"stored": [*rows, row("b", 0, 101, **sunday), row("c")]}, [
        (7, 23, 2, 200.5, 1.5)
    ]


@case
def like_view_elasticity() -> Case:
    rows = [row(f"a{n}", 0, n * n, likes=2 * n) for n in (10, 20, 40)] + [
        row("a10", 1, likes=0)
    ]
    rows += [row(f"b{n}", likes=n, category_id=None) for n in (1, 2, 3)]
    rows += [row(f"c{n}", 0, n, likes=n, category_id=2) for n in (1, 2)]
    return {"stored": rows}, [
        (None, 3, None, None, None),
        (1, 3, 0.5, math.log(2), 1.0),
    ]


@case
def daily_top_videos() -> Case:
    video_ids = [*"Zabcdefghi", "j"]
    return {"stored": [*map(row, reversed(video_ids)), make_superseded_row("j")]}, [
        ("us", BASE_DATE, rank, video_id, "Title", "Channel", "Music", 100, 100 / 11)
        for rank, video_id in enumerate(video_ids[:10], 1)
    ]


@case
def chart_position_moves() -> Case:
    polls = [{"items": [None, item(), item(views="1")]}, {"items": [item(views="160")]}]
    polls += [
        {"response_id": 2, "polled_at": at(1.5), "items": [item(views="130")]}
    ] * 2
    return {"responses": polls}, [
        (0, "v", "us", at(), 2, None, None, 100, None),
        (1, "v", "us", at(), 1, 2, 1, 160, None),
        (2, "v", "us", at(1.5), 1, 1, 0, 130, -20.0),
    ]


MULTI_REGION_ROWS = [
    row("a"),
    row("a", 0, region="gb"),
    row("a", 3, region="gb"),
    row("b", 2, region="gb"),
]
MULTI_REGION_ROWS += [
    row("b"),
    row("c"),
    row("d", region="ca"),
    row("c", None, region="ca"),
]


@case
def cross_region_spread() -> Case:
    return {"stored": MULTI_REGION_ROWS}, [
        ("a", "gb", BASE_DATE, 2, ["gb", "us"], [0, 0], True),
        ("b", "us", BASE_DATE, 2, ["us", "gb"], [0, 2], False),
        ("c", "us", BASE_DATE, 1, ["us"], [0], False),
        ("d", "ca", BASE_DATE, 1, ["ca"], [0], False),
    ]


@case
def region_overlap() -> Case:
    return {"stored": MULTI_REGION_ROWS}, [
        ("ca", "gb", 1, 2, 0, 0.0, 0, 0, 0, None),
        ("ca", "us", 1, 3, 0, 0.0, 0, 0, 0, None),
        ("gb", "us", 2, 3, 2, 2 / 3, 0, 1, 1, -1.0),
    ]


@case
def top_channels() -> Case:
    rows = [row("a", 0, 50), row("a", None, 50), row("b", channel_title=None)]
    return {
        "stored": [
            *rows,
            row("c", 0, 200, channel_title="z"),
            row("d", 0, 0, region="gb"),
        ]
    }, [
        ("gb", 1, "Channel", 0, 1, None),
        ("us", 1, "z", 200, 1, 50.0),
        ("us", 2, "Channel", 100, 1, 25.0),
        ("us", 3, None, 100, 1, 25.0),
    ]


@case
def channel_net_views() -> Case:
    rows = [
        row("a", channel_title="Old"),
        row("a", 0, 100, region="gb", channel_title="New"),
    ]
    rows += [row("a", 1, 200, channel_title=None), row("a", 2, -1), row("b", 0, 0)]
    return {"stored": rows}, [
        ("Channel", 1, 1, 0, 0, None, 2),
        ("New", 1, 2, 200, 400, 2.0, 1),
    ]


@case
def channel_weekly_rank_moves() -> Case:
    entries = [
        ("a", 0, 5),
        ("b", 1, 5),
        ("a", 2, 1),
        ("b", 2, 9),
        ("b", 9, 1),
        ("a", 16, 1),
    ]
    return {"stored": [row(*entry, channel_title=entry[0]) for entry in entries]}, [
        ("us", MONDAY, "a", 5, 1, None, None, "new"),
        ("us", MONDAY, "b", 5, 2, None, None, "new"),
        ("us", day(2), "a", 1, 2, 1, -1, "down"),
        ("us", day(2), "b", 9, 1, 2, 1, "up"),
        ("us", day(9), "b", 1, 1, 1, 0, "same"),
        ("us", day(16), "a", 1, 1, None, None, "back"),
    ]


@case
def channel_cohort_retention() -> Case:
    entries = [("a", 0), ("a", 1), ("A", 1), ("a", 9), ("b", 2), (None, 2)]
    return {
        "stored": [row("v", offset, channel_title=name) for name, offset in entries]
    }, [
        ("us", MONDAY, 0, 2, 2, 100.0),
        ("us", MONDAY, 2, 2, 1, 50.0),
        ("us", day(2), 0, 1, 1, 100.0),
    ]


@case
def channel_identity_groups() -> Case:
    video_channels = [
        ("v", "c"),
        ("v", "b"),
        ("w", "b"),
        ("w", "a"),
        ("w", None),
        ("x", None),
        ("x", "A"),
    ]
    rows = [row(video, None, channel_title=name) for video, name in video_channels]
    return {"stored": rows}, [("A", "A", 1, 1), *((name, "a", 3, 2) for name in "abc")]


@case
def category_region_matrix() -> Case:
    rows = [row("a"), row("a", 1), row("a", region="gb"), row("b", None, region="US")]
    rows += [row("a", 2, category_id=None), row("a", 3, category_id=7)]
    return {"stored": rows}, [("Music", 1, 1, *[0] * 8, 2), ("Unknown", 1, *[0] * 9, 1)]


@case
def trending_cube() -> Case:
    rows = [row("a", offset, category_id=None, likes=5) for offset in (0, 1)]
    return {"stored": [*rows, make_superseded_row("a")]}, [
        (level, region, None, month, 2, 1, 1, 200, 10, 5.0)
        for level, (region, _, month) in enumerate(
            product(["us", None], range(2), [APRIL, None])
        )
    ]


@case
def category_names_as_of() -> Case:
    payloads = [
        (1, make_category_json(("1", "Lost"))),
        (1, make_category_json(("1", "Tie"))),
        (2, "{"),
    ]
    payloads.append((3, make_category_json(("2", "Other"))))
    files = [{"arrived_at": at(hour), "body": body} for hour, body in payloads]
    return {
        "files": files,
        "responses": [{"polled_at": at(hour)} for hour in range(4)],
    }, [
        (hour, "v", "us", at(hour), 1, *lookup_result)
        for hour, lookup_result in enumerate(
            [(None, "Unknown"), (1, "Tie"), (1, "Tie"), (3, "Unknown")]
        )
    ]


@case
def category_title_history() -> Case:
    snapshots = [
        [("1", "A")],
        [("1", None)],
        [("1", "B"), ("1", "A")],
        [("1", "a")],
        [("1", "A")],
    ]
    files = [
        {"arrived_at": at(n // 2), "body": make_category_json(*items)}
        for n, items in enumerate(snapshots)
    ]
    return {"files": files}, [
        ("us", "1", 1, "A", at(0), at(1), 2),
        ("us", "1", 2, "a", at(1), at(2), 1),
        ("us", "1", 3, "A", at(2), None, 1),
    ]


@case
def tag_popularity() -> Case:
    rows = [
        row("a", tags='x y|" X Y "|[none]'),
        row("a", 1, 300, tags="x y"),
        row("a", 2, 900),
    ]
    rows += [
        row("b", 0, 7, tags="x y", channel_title=None),
        make_superseded_row("b", tags="gone"),
    ]
    return {"stored": rows}, [("us", "x y", 3, 2, 1, 307, BASE_DATE, day(1))]


@case
def tag_associations() -> Case:
    rows = [
        row("a", tags="x|y|z"),
        row("b", tags="x|y|z"),
        row("c", tags="x"),
        row("d", tags="x"),
    ]
    rows += [row("c", 1, tags="y"), row("e", tags="w"), row("f", tags="[none]")]
    return {"stored": rows}, [("x", "y", 3, 4, 3, 0.75, 1.0, 1.25)]


@case
def tag_centrality() -> Case:
    tags = {"a": "hub|x", "b": "hub|x", "c": "hub|y", "d": "y|hub", "e": "alone"}
    # Each iteration sets the hub's score to 0.05 + 0.85 * (1 - score), which oscillates around 18/37.
    hub_score = 18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** 15
    expected = [
        ("hub", 2, 4, hub_score),
        ("x", 1, 2, (1 - hub_score) / 2),
        ("y", 1, 2, (1 - hub_score) / 2),
    ]
    return {"stored": [row(video, tags=tags[video]) for video in tags]}, expected


@case
def tag_communities() -> Case:
    tag_strings = ["a|b"] * 2 + ["b"] * 18 + ["c|d"] * 2 + ["d"] * 19 + ["e|f"]
    rows = [row(f"v{n}", tags=tags) for n, tags in enumerate(tag_strings)]
    return {"stored": rows}, [("a", "a", 2), ("b", "a", 2)]


@case
def similar_channels() -> Case:
    tags_by_channel = {"a": "abcdefg", "b": "abcdxyz", "c": "abcmnop", "d": "abcd"}
    rows = [
        row(name, channel_title=name, tags="|".join(tags))
        for name, tags in tags_by_channel.items()
    ]
    return {"stored": rows}, [("a", "b", 4, 0.4)]


@case
def category_title_terms() -> Case:
    rows = [
        row("a", title="The cat, the CAT"),
        row("b", title="cat 4u"),
        row("a", 1, title=None),
    ]
    rows += [
        row("c", title="the ox elk", category_id=2),
        row("c", -1, title="old", category_id=2),
    ]
    idf = math.log(2)
    expected = [(1, 1, "cat", 2, 2 * idf), (2, 1, "elk", 1, idf), (2, 2, "ox", 1, idf)]
    return {"stored": rows}, expected


@case
def description_link_hosts() -> Case:
    rows = [
        row("a", description="xHTTP://WWW.A.example./1 http://a.example:80 http://.")
    ]
    rows += [
        row("b", 2, description="https://a.example", region="gb", channel_title=None)
    ]
    return {"stored": rows}, [("a.example", 2, 1, 2, BASE_DATE, day(2))]


@case
def bronze_preclean_profile() -> Case:
    records = [
        {"video_id": "", "title": "", "views": "1,204"},
        {"title": None, "region": "US "},
    ]
    polls = [{"items": [None, item(views="-1")]}, {"items": None, "region": "gb"}]
    expected = [
        ("flat", "us", 2, 0, 1, 0, 1, 0, False),
        ("nested", "us", 2, 1, 1, 1, 1, 1, True),
    ]
    return {"flat": records, "responses": polls}, expected


@case
def invalid_date_audit() -> Case:
    records = [
        {"trending_date": raw_date} for raw_date in ("24.29.02", "23.29.02", None)
    ]
    records += [{"trending_date": None, "arrived_at": at(2)}]
    records += [{"trending_date": "", "video_id": None}]
    return {"flat": records, "responses": [{"poll_date": "2024-4-20"}]}, [
        ("flat", "us", None, 2, 1, at(), at(2)),
        ("flat", "us", "23.29.02", 1, 1, at(), at()),
        ("nested", "us", "2024-4-20", 1, 1, at(), at()),
    ]


@case
def unreadable_value_audit() -> Case:
    items = [item(views=raw_views) for raw_views in (" +7 ", "n/a", str(2**63), None)]
    return {"responses": [{"items": items}]}, [
        ("nested", "category_id", 4, 0, 0, None),
        ("nested", "comment_count", 0, 4, 0, None),
        ("nested", "likes", 0, 4, 0, None),
        ("nested", "views", 1, 1, 2, str(2**63)),
    ]


@case
def source_reconciliation() -> Case:
    records = [
        {"views": "1"},
        {"views": "130"},
        {"video_id": "w", "title": None, "views": ""},
    ]
    polls = [{"items": [item(), item("w"), item("polled")]}]
    return {"flat": records, "responses": polls}, [
        ("us", BASE_DATE, 0, 1, 2, 1, 1, -30, 30)
    ]


@case
def late_arrival_profile() -> Case:
    arrivals = [("a", -0.1), ("a", 99), ("b", 24), ("c", 47.9), ("d", 48), (None, 500)]
    records = [
        {"video_id": video, "arrived_at": at(hours)} for video, hours in arrivals
    ]
    delays = [(-1, 1, 25.0), (1, 2, 75.0), (2, 1, 100.0)]
    return {"flat": records}, [("flat", "us", *delay) for delay in delays]


@case
def response_envelope_audit() -> Case:
    base_poll = {
        "ingest_meta": {"region": " US", "video_count": 2},
        "items": [None, None],
    }
    polls = [
        base_poll,
        base_poll | {"items": None},
        {"items": [item(), item()], "poll_hour": "0"},
    ]
    polls += [base_poll | {"response_id": 3, "region": "gb"}] * 2
    problems = [
        (1, "count_mismatch"),
        (1, "no_items"),
        (2, "folder_mismatch"),
        (2, "no_metadata"),
    ]
    problems += [(2, "repeated_video"), (3, "redelivered"), (3, "region_mismatch")]
    return {"responses": polls}, [
        (*p, "gb" if p[0] == 3 else "us", at()) for p in problems
    ]


@case
def poll_coverage_gaps() -> Case:
    polls = [
        {"polled_at": at(5.9)},
        {"polled_at": at(6), "items": []},
        {"polled_at": at(18)},
    ]
    unpolled_region_gaps = [
        (region, at(0), at(24), 4) for region in "ca de fr gb in jp kr mx ru".split()
    ]
    return {"responses": polls}, [*unpolled_region_gaps, ("us", at(6), at(18), 2)]


@case
def duplicate_key_audit() -> Case:
    rows = [
        row("a"),
        row("a"),
        make_superseded_row("a"),
        row("b", None),
        row("b", None),
        row("c"),
    ]
    return {"stored": rows}, [
        ("a", "us", BASE_DATE, 3, 2, at(-1), at(), True, 1099),
        ("b", "us", None, 2, 1, at(), at(), False, 100),
    ]


@case
def quality_by_partition() -> Case:
    rows = [row(f"v{n}", 0, LIMIT, title="" if n else None) for n in range(20)]
    rows += [row("v", None, -1), row("v", None, LIMIT + 1, channel_title=None)]
    failed_checks = [
        "duplicate_key",
        "null_date",
        "null_pct",
        "row_count",
        "value_range",
    ]
    return {"stored": rows}, [
        ("us", None, 2, 0.0, 50.0, 1, 1, 1, failed_checks, False),
        ("us", BASE_DATE, 20, 5.0, 0.0, 0, 0, 0, [], True),
    ]


@case
def category_lookup_audit() -> Case:
    rows = [row("a"), row("a"), row("b", category_id=2), row("c", category_id=None)]
    return {"stored": rows}, [
        (1, ["Music"], 1, 2, 1, "ok"),
        (2, [], 0, 1, 1, "unnamed"),
    ]


@case
def daily_volume_anomalies() -> Case:
    classified_counts = [
        (2, "normal"),
        (1, "low"),
        (6, "normal"),
        (0, "missing"),
        (7, "high"),
    ]
    days = [(4, None, "no_baseline")] * 7 + [
        (count, 4, status) for count, status in classified_counts
    ]
    rows = [
        row("v", offset)
        for offset, (count, _, _) in enumerate(days)
        for _ in range(count)
    ]
    return {"stored": rows}, [
        ("us", day(offset), *stats) for offset, stats in enumerate(days)
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name: str, data_dir) -> list:
        tables = {"stored_categories": MUSIC}
        for source, rows in CASES[name]()[0].items():
            table_name, build = TABLES[source]
            tables[table_name] = build(spark, *rows).toArrow().to_pylist()
        result_df = all_queries()[name](spark, write_tables(data_dir, tables))
        return values(result_df, *result_df.columns)

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        )
        for expected in CASES[name]()[1]
    ]
