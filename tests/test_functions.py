"""Tests for column expressions using synthetic edge-case inputs."""

from collections.abc import Callable
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct

from chartlake.functions import documents, parsing, paths, text, times
from chartlake.plans.silver import with_ratios
from chartlake.schemas import STRING, TIMESTAMP, record
from chartlake.sources.dataset import create_local_dataframe
from tests.rows import stored


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that checks a function against {input: expected} cases, with ANSI on or off."""

    def assert_cases(
        function: Callable[[Column], Column], cases: dict, data_type=STRING
    ) -> None:
        input_df = create_local_dataframe(
            spark, record(given=data_type), [{"given": value} for value in cases]
        )
        results = (
            input_df.select(function(col("given"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def expect_nulls(*inputs: str) -> dict:
    return dict.fromkeys((None, "", *inputs))


def test_parses_integers(check):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = expect_nulls(
        "n/a", "1,204", "1.0", "1e3", "\t4", "4\n", "٣", "-", "1 2", str(2**63)
    )
    check(parsing.read_integer, valid | invalid)


def test_parses_booleans(check):
    true_cases = dict.fromkeys(("true", "T", " Yes ", "y", "1"), True)
    false_cases = dict.fromkeys(("FALSE", "f", "no", " N", "0"), False)
    check(
        parsing.read_flag,
        true_cases | false_cases | expect_nulls("2", "\ttrue", "yes!", "on"),
    )


def test_parses_export_dates_with_day_before_month(check):
    valid = {"17.14.11": date(2017, 11, 14), "24.29.02": date(2024, 2, 29)}
    valid["95.01.02"] = date(2095, 2, 1)
    invalid = expect_nulls(
        "17.14.13", "23.29.02", "24.3.4", " 24.19.04", "24.19.04\n", "2024-04-19"
    )
    check(parsing.read_dotted_day, valid | invalid)


def test_parses_iso_partition_dates(check):
    invalid = expect_nulls(
        "2024-04-31", "2024-4-2", "2024", "2024-04-19T00", "24.19.04", "0000-01-01"
    )
    check(parsing.read_iso_day, {"2024-04-19": date(2024, 4, 19)} | invalid)


def test_parses_dates_in_either_format(check):
    valid = dict.fromkeys(("24.19.04", "2024-04-19"), date(2024, 4, 19))
    check(parsing.read_any_day, valid | expect_nulls("24.04.19"))


def test_parses_utc_timestamps(check):
    valid = {
        "2024-02-25T23:59:59Z": datetime(2024, 2, 25, 23, 59, 59, tzinfo=UTC),
        "2024-02-26T00:00:00.5+00:00": datetime(
            2024, 2, 26, 0, 0, 0, 500_000, tzinfo=UTC
        ),
    }
    invalid = expect_nulls(
        "2024-02-30T00:00:00Z", "2024-02-26T01:00:00+01:00", "2024-02-26T01:00:00"
    )
    check(parsing.read_instant, valid | invalid)


def test_time_functions_use_utc_regardless_of_session_time_zone(check):
    timestamp = datetime(2024, 12, 31, 23, 5, 9, 12, tzinfo=UTC)
    check(times.utc_day, {timestamp: date(2024, 12, 31), None: None}, TIMESTAMP)
    check(times.hour_text, {timestamp: "23"}, TIMESTAMP)
    check(times.ingestion_id, {timestamp: "20241231_230509"}, TIMESTAMP)
    check(
        times.instant_text, {timestamp: "2024-12-31T23:05:09.000012+00:00"}, TIMESTAMP
    )


def test_url_decodes_notification_keys_leniently(check):
    cases = {
        "region%3Dus/a+b%2B%C3%A9": "region=us/a b+é",
        "100%": "100%",
        "%zz%4": "%zz%4",
    }
    check(paths.decode_notice_key, cases)


def test_extracts_region_from_first_matching_path_segment(check):
    cases = {"a/region=CA/region=us/f": "CA", "region=a=b/f": "a=b"}
    check(
        paths.region_of,
        cases | dict.fromkeys(("subregion=x/f", "region=/f", ""), "unknown"),
    )


def test_file_name_encoding_prevents_path_traversal_and_round_trips(check):
    names = {
        "a/b c+d.csv": "a/b c+d.csv",
        "../_x": "%2E./%5Fx%.csv",
        "/a//b/": "%/a/%/b/%.csv",
    }
    names |= {
        "": "%.csv",
        "%.csv": "%25.csv",
        "a:%41": "a%3A%2541%.csv",
        "😀/x": "😀/x%.csv",
    }
    names |= {
        "v1.0/a.CSV": "v1.0/a.CSV",
        "a.json": "a.json%.csv",
        "a.csv/b.csv": "a%2Ecsv/b.csv",
    }
    check(paths.file_name_for, names)
    check(paths.key_for, {name: key for key, name in names.items()})


def test_normalizes_and_deduplicates_tags(check):
    cases = {
        'One|" two  words "|"ONE"||" "|É': ["one", "two  words", "é"],
        'a"b|x': ['a"b', "x"],
    }
    check(text.tag_set, cases | {"[none]": [], '"[None]"|': [], "": [], None: None})


def test_tokenization_keeps_combining_marks_and_drops_single_letters(check):
    check(
        text.words,
        {"A Tea-time 4u": ["tea", "time"], "हिन्दी 𠀀 𠀀𠀁": ["हिन्दी", "𠀀𠀁"]},
    )


def test_extracts_link_hosts_without_truncating_long_text(check):
    cases = {
        "HTTP://WWW.A.example./x http://a.example:80": ["a.example"],
        "http://http://www.www.b.example https://...": ["http", "www.b.example"],
        "word " * 20_000 + "https://last.example": ["last.example"],
    }
    check(text.link_hosts, cases)


def test_document_parsing_requires_single_complete_json_object(spark):
    valid = ["{}", ' {"a": "x"}\n', '{"a": {"b": 1}}', '{"_end": "x"}']
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a":',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{},{"_end": "x"}]']
    bodies_df = create_local_dataframe(
        spark, record(body=STRING), [{"body": body} for body in valid + invalid]
    )
    parsed_df = documents.with_parsed_document(bodies_df, record(a=STRING)).filter(
        "document IS NOT NULL"
    )
    assert [row.body for row in parsed_df.collect()] == valid


def test_appends_field_without_reserializing_document(check):
    def append_test_field(document: Column) -> Column:
        return documents.append_field(document, "m", struct(lit(1).alias("n")))

    check(
        append_test_field,
        {"{}": '{"m": {"n":1}}', '{"x":\n1.50}\r\n': '{"x":1.50, "m": {"n":1}}'},
    )


def test_ratios_round_half_up_and_are_zero_for_non_positive_views(spark):
    counts = [
        {"views": 3, "likes": 1, "dislikes": 1},
        {"views": 2_000_000, "likes": 1, "comment_count": 4},
        {"views": 0, "likes": 5},
        {"views": -4, "likes": 5},
        {"views": 2**62, "likes": 2**62, "dislikes": 2**62},
    ]
    ratios = (
        with_ratios(stored(spark, *counts))
        .select("like_ratio", "engagement_rate")
        .collect()
    )
    assert ratios == [(33.3333, 66.6667), (0.0001, 0.0003), (0, 0), (0, 0), (100, 200)]
