"""Small source tables covering edge cases: ties, nulls, boundary values and unusual text.

All data is synthetic, including the deliberately corrupted bodies and keys.
Values are sampled from small pools, so key collisions and timestamp ties are frequent.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chartlake import schemas

SCHEMAS = {
    "raw_statistics": schemas.RAW_STATISTICS,
    "raw_responses": schemas.RAW_RESPONSES,
    "fetch_results": schemas.FETCH_RESULTS,
    "csv_uploads": schemas.CSV_UPLOADS,
    "category_files": schemas.CATEGORY_FILES,
    "stored_statistics": schemas.STORED_STATISTICS,
    "stored_categories": schemas.STORED_CATEGORIES,
}

REGIONS = [
    "us",
    "us",
    "us",
    "gb",
    "gb",
    "ca",
    " US ",
    "GB",
    " ",
    "007",
    "é=1/%41",
    "unknown",
]
VIDEOS = [None, "", "a", "A", "a ", "b", "c", "😀", "￮"]
TITLES = [
    None,
    "",
    "Tea time",
    "tea Time!",
    "हिन्दी गाना",
    "été x 𠀀𠀁",
    'one,"two"\n3',
]
CHANNELS = [
    None,
    "",
    "Ana",
    "ana",
    "Ana ",
    "Bo",
    "😀",
    "￮",
    "Cy",
    "Di",
    "Ed",
    "Flo",
    "Gus",
]
CATEGORIES = [None, "1", "01", " 2 ", "+3", "4", "-5", "x", "", "99"]
NUMBERS = [
    None,
    "",
    "0",
    "7",
    " 12 ",
    "+5",
    "-3",
    "1,204",
    "1.0",
    "1e3",
    "\t4",
    "4\n",
    "٣",
]
NUMBERS += [
    "100000",
    "999999",
    "1000000",
    "120000000",
    "50000000001",
    "9223372036854775808",
]
FLAGS = [None, "", "True", " no ", "Y", "0", "?", "\ttrue", "yes!"]
FLAT_DAYS = ["24.29.02", "24.01.03", "24.02.03", "24.19.04", "24.20.04"] * 3
FLAT_DAYS += [
    None,
    "",
    "24.31.04",
    "24.3.4",
    " 24.19.04",
    "2024-04-19",
    " 2024-04-20 ",
    "2024-4-2",
]
POLL_DAYS = ["2024-04-19", "2024-04-20", "2024-03-01"] * 3
POLL_DAYS += ["2024-04-31", "latest", "", "24.19.04"]
TIMESTAMPS = [
    None,
    "unknown",
    "2024-02-25T23:59:59Z",
    "2024-03-20T00:00:00.123456789+00:00",
]
TIMESTAMPS += [
    "2024-02-30T00:00:00Z",
    "2024-02-26T24:00:00Z",
    "2024-02-26T01:00:00+01:00",
]
TIMESTAMPS += ["2024-02-26 01:00:00Z", "2024-02-26T00:30:00.5Z"]
TAGS = [
    "a",
    '"A"',
    ' " b " ',
    "c d",
    "é",
    "[None]",
    "",
    '"',
    "e",
    "f",
    "g",
    "h",
    "😀",
    "￮",
]
DESCRIPTIONS = [
    None,
    "",
    "see HTTP://WWW.Example.org./x and http://http://b.example:80",
]
DESCRIPTIONS += [
    "https://www. https://... xhttps://www.www.c-d.example\r\nback\\slash\\"
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "<html>",
    '{"items": [',
    '{"a": 1} x',
    '{"a": 1}]',
    "{},{}",
    "{'a': 1}",
]
INVALID_JSON_OBJECTS += ['[{"id": "1"}]', "null", "7", '"text"']
EDGE_CASE_JSON_OBJECTS = [
    "{}",
    " {\n}\n",
    '{"items": []}',
    '{"items": null, "etag": 5}',
    '{"items": "x"}',
]
EDGE_CASE_JSON_OBJECTS += [
    '{"items": {"id": "1"}}',
    '{"id": 2, "snippet": {"title": "Alone"}}',
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all seven source tables, empty unless provided, and return the directory path."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables. Rows sharing an id are duplicates, as in real deliveries."""
    generator = _RowGenerator(seed)
    return {
        "raw_statistics": generator.with_copies(
            [generator.record(i) for i in range(400)]
        ),
        "raw_responses": generator.with_copies(
            [generator.response(i) for i in range(120)]
        ),
        "fetch_results": generator.with_copies([generator.call(i) for i in range(200)]),
        "csv_uploads": [generator.upload(i) for i in range(40)],
        "category_files": generator.with_copies(
            [generator.category_file(i) for i in range(80)]
        ),
        "stored_statistics": generator.with_copies(generator.stored_rows(900)),
        "stored_categories": [generator.stored_category() for _ in range(14)],
    }


class _RowGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def sometimes(self, value):
        return None if self.random() < 0.1 else value

    def april_time(self) -> datetime:
        start = datetime(2024, 4, self.choice([19, 20, 21, 25, 26]), tzinfo=UTC)
        hours = self.choice([0, 6, 9, 15, 18])
        micros = self.choice([0, 0, 0, 1, -1])
        return start + timedelta(hours=hours, microseconds=micros)

    def tag_text(self) -> str | None:
        return self.sometimes("|".join(self.choices(TAGS, k=self.randrange(4))))

    def flat_fields(self) -> dict:
        return {
            "video_id": self.choice(VIDEOS),
            "trending_date": self.choice(FLAT_DAYS),
            "title": self.choice(TITLES),
            "channel_title": self.choice(CHANNELS),
            "category_id": self.choice(CATEGORIES),
            "publish_time": self.choice(TIMESTAMPS),
            "tags": self.tag_text(),
            **{name: self.choice(NUMBERS) for name in schemas.COUNT_COLUMNS},
            "thumbnail_link": self.sometimes("https://img.example/x.jpg"),
            **{name: self.choice(FLAGS) for name in schemas.FLAG_COLUMNS},
            "description": self.choice(DESCRIPTIONS),
        }

    def record(self, number: int) -> dict:
        source_fields = {"record_id": number, "region": self.choice(REGIONS)}
        return self.flat_fields() | source_fields | {"arrived_at": self.april_time()}

    def item(self) -> dict | None:
        snippet = {
            "title": self.choice(TITLES),
            "channelTitle": self.choice(CHANNELS[:6]),
            "categoryId": self.choice(CATEGORIES),
            "publishedAt": self.choice(TIMESTAMPS),
            "description": self.choice(DESCRIPTIONS),
            "tags": self.sometimes(self.choices([None, *TAGS], k=self.randrange(4))),
            "thumbnails": self.sometimes(
                {"default": self.sometimes({"url": "picture"})}
            ),
        }
        counts = {
            name: self.choice(NUMBERS)
            for name in ("viewCount", "likeCount", "commentCount")
        }
        parts = {
            "snippet": self.sometimes(snippet),
            "statistics": self.sometimes(counts),
        }
        return self.sometimes({"id": self.choice(VIDEOS)} | parts)

    def response(self, number: int) -> dict:
        meta = {
            "region": self.choice([None, *REGIONS]),
            "video_count": self.choice([None, 0, 3]),
        }
        return {
            "response_id": number - 20,
            "region": self.choice(REGIONS),
            "poll_date": self.choice(POLL_DAYS),
            "poll_hour": self.choice(["00", "06", "6"]),
            "polled_at": self.april_time(),
            "arrived_at": self.april_time(),
            "items": self.sometimes(
                [self.item() for _ in range(self.choice([0, 1, 3, 3, 13]))]
            ),
            "ingest_meta": self.sometimes(meta),
        }

    def body(self, make_entry) -> str | None:
        if self.random() < 0.4:
            return self.choice(INVALID_JSON_OBJECTS + EDGE_CASE_JSON_OBJECTS)
        items = [make_entry() for _ in range(self.randrange(1, 7))]
        document = {"etag": self.choice([None, 'e"é', 12]), "items": items}
        return json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )

    def category_entry(self):
        snippet = {
            "channelId": self.sometimes("owner"),
            "title": self.choice([None, "Music", "music", "Music", "Émoji 😀", 7]),
            "assignable": self.choice([None, True, False]),
        }
        extra_fields = [
            {},
            {"Title": "x"},
            {"a": {"b": {"c.d": [1]}, "e": {}}},
            {"a": 1},
            {"a_f": "{}"},
        ]
        entry = {
            "id": self.choice([*CATEGORIES, 1]),
            "kind": self.sometimes("category"),
        }
        entry["snippet"] = self.sometimes(snippet | self.choice(extra_fields))
        return self.choice(
            [entry] * 12 + [None, 3, "text", [entry], entry | {"snippet": "text"}]
        )

    def call(self, number: int) -> dict:
        offset = timedelta(seconds=self.choice([0, 0.000005, 420, 86_400]))
        run_at = datetime(2024, 5, 1, 23, 50, tzinfo=UTC) + offset
        kind = self.choice(["trending", "categories"])
        delay = timedelta(seconds=self.choice([0, 590, 600, 620, 620.000001, 650]))
        return {
            "fetch_id": number - 20,
            "run_at": run_at,
            "region": self.choice(REGIONS),
            "kind": kind,
            "fetched_at": run_at + delay,
            "error_text": self.choice([None] * 8 + ["", "timed out"]),
            "body": self.body(self.item if kind == "trending" else self.category_entry),
        }

    def csv_line(self) -> str:
        def format_field(value: str | None) -> str:
            text = value or ""
            should_quote = self.random() < 0.2 or any(char in text for char in ',"\r\n')
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        fields = [format_field(value) for value in self.flat_fields().values()]
        return ",".join(
            self.choice([fields] * 8 + [fields[:15], [*fields, ""], ["# note"], []])
        )

    def upload(self, number: int) -> dict:
        prefixes = [
            "statistics/region=us/",
            "statistics/region=gb/deep/",
            "statistics/region=US/",
        ]
        prefixes += [
            "statistics/region=/",
            "statistics/old/region=ca/",
            "other/region=us/",
        ]
        prefixes += ["", "../", "/region=in//"]
        filenames = [
            "a.csv",
            "a b+c.CSV",
            "%41%.csv",
            "_é:[1]*.csv",
            ".hidden",
            "a.json",
            "a.gz",
        ]
        lines = [",".join(schemas.FLAT_COLUMNS)]
        lines += [self.csv_line() for _ in range(self.randrange(9))]
        text = "".join(line + self.choice(["\n", "\r\n"]) for line in lines)
        return {
            "upload_id": number,
            "object_key": self.choice(prefixes) + self.choice(filenames),
            "uploaded_at": datetime(2024, 5, self.choice([1, 2]), tzinfo=UTC),
            "body": self.choice(["", "\ufeff"])
            + self.choice([text, text.rstrip("\r\n")]),
        }

    def category_file(self, number: int) -> dict:
        partition_dirs = [
            "region%3Dus",
            "region=us",
            "region%3DGB",
            "region%3D+gb",
            "region%3D",
            "x",
        ]
        filename = self.choice(["list.json", "a+b%2B%C3%A9.json", "100%.json", "%zz%4"])
        return {
            "file_id": number - 20,
            "object_key": f"lists/{self.choice(partition_dirs)}/{filename}",
            "arrived_at": self.april_time(),
            "body": self.body(self.category_entry),
        }

    def stored_row(self) -> dict:
        number = self.choice([self.randrange(6), self.randrange(60)])
        early_offset = self.randrange(12)
        late_offset = self.randrange(16, 30)
        day_offset = (
            late_offset + 2
            if number >= 50
            else self.choice([early_offset, late_offset])
        )
        video_channel = f"c{(number + self.randrange(2)) // 3 * 2 + (number % 9 == 0)}"
        month_and_day = self.choice([(1, 5), (2, 1), (3, 1), (3, 9)])
        return self.flat_fields() | {
            "video_id": self.choice(VIDEOS[1:]) if number < 6 else f"v{number}",
            "region": self.choice(REGIONS),
            "trending_date": self.sometimes(
                date(2024, 2, 22) + timedelta(days=day_offset)
            ),
            "channel_title": (
                self.choice(CHANNELS) if number < 6 else self.sometimes(video_channel)
            ),
            "category_id": self.choice([None, 1, 1, 1, 2, 3, 77]),
            "views": self.choice(
                [-5, 0, 5, 5, 1000, 3**15, 50_000_000_000, 50_000_000_001]
            ),
            **{
                name: self.choice([-1, 0, 3, 70, 3**21])
                for name in schemas.COUNT_COLUMNS[1:]
            },
            **{name: self.choice([None, True, False]) for name in schemas.FLAG_COLUMNS},
            "_processed_at": datetime(2024, *month_and_day, tzinfo=UTC),
            "_job_name": "earlier_run",
        }

    def stored_rows(self, count: int) -> list[dict]:
        version_key = itemgetter(*schemas.KEY, "_processed_at")
        rows = [self.stored_row() for _ in range(count)]
        return list({version_key(row): row for row in rows}.values())

    def stored_category(self) -> dict:
        return {
            "id": self.choice(CATEGORIES),
            "snippet_title": self.choice(
                [None, "Music", "music", "Unknown", "😀", "￮"]
            ),
            "_ingestion_timestamp": "2024-03-31T12:00:00+00:00",
            "_source_file": "seed.json",
            "region": self.choice(REGIONS),
        }
