"""Tests for CSV feed ingestion: the dialect, validation rules and landing directory."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from reelmart.plans.ingest.quarantine import (
    landed_rejects_by_file,
    load_rejects,
    quarantine_landed,
)
from reelmart.plans.ingest.staging import (
    load_feed,
    load_feeds,
    build_load_report,
    staging_load,
)
from reelmart.session import overridden
from reelmart.sources.csv_feeds import read_feed
from reelmart.sources.csv_records import MAX_LINE_BREAKS
from reelmart.sources.landing import write_landing_files
from reelmart.sources.schemas import FEEDS
from reelmart.sources.validation import (
    select_valid_records,
    parse_integer,
    parse_timestamp,
    rejected,
)
from reelmart.streaming.intake import stream_ratings_load
from tests.odd_site import LARGEST, LEAST, csv_field
from tests.support import (
    assert_same_rows,
    make_dataframe,
    physical_plan,
    collect_rows,
    source,
    write_sources,
)

INTEGERS = {
    "7": 7,
    "+007": 7,
    "-0": 0,
    "3.5": 4,
    "-0.5": -1,
    "2.4" + "9" * 50: 2,
    "0" * 50 + "1": 1,
    str(LARGEST): LARGEST,
    f"{LEAST}.4": LEAST,
    **dict.fromkeys([f"{LARGEST}.5", str(LARGEST + 1), f"{LEAST}.5"]),
    **dict.fromkeys(
        ["", " 1", "1 ", "1\n", "1.", ".5", "1e3", "-", "1,5", "0x1", "٣", "1.2.3"]
    ),
}
TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    **dict.fromkeys(
        ["", "2020", "2020-07", "1600000000", "2023-02-29", "29-02-2024", "2024-2-9"]
    ),
    **dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01 23:59:60", "2024-01-01 10:00"]),
    **dict.fromkeys(
        ["2024-01-01 10:00:00Z", "2024-01-01 10:00:00.1234567", "2024-01-01 "]
    ),
    "0000-01-01": None,
}

# Synthetic age_group records, some deliberately malformed: (text, id, name, reason, column).
RECORDS = [
    ('1,"a,b"', 1, "a,b", None, None),
    ('2,"x ""y"" z"', 2, 'x "y" z', None, None),
    ("6,", 6, None, None, None),
    ('7,""', 7, "", None, None),
    ("8,None", 8, "None", None, None),
    ("9,\\N", 9, None, None, None),
    ('"10","ends in \\"', 10, "ends in \\", None, None),
    ("3.5, r ", 4, " r ", None, None),
    (",", None, None, None, None),
    ("12," + "🎬" * 45, 12, "🎬" * 45, None, None),
    ("13," + "é" * 46, 13, None, "too_long", "name"),
    ("id,name", None, "name", "bad_integer", "id"),
    ("#," + "x" * 46, None, None, "bad_integer", "id"),
    ('"",q', None, "q", "bad_integer", "id"),
    ("4", 4, None, "field_count", None),
    ("5,a,", 5, "a", "field_count", None),
]
EDGE_CASE_RECORDS = [
    ('20,"p\n\n21,q\n"', 20, "p\n\n21,q\n", None, None),
    ('22,"\\N"', 22, "\\N", None, None),
    ('"\\N",a', None, "a", "bad_integer", "id"),
    ("23,a\rb", 23, "a\rb", None, None),
    ('11,5" disk', 11, '5" disk', None, None),
    ('25,"a"b', 25, None, "field_count", None),
    (" ", None, None, "field_count", None),
    ("," * 30_000, None, None, "field_count", None),
    ('24,"never closed', 24, None, "field_count", None),
]


def write_file(
    path, records, line_end="\n", header="1,a header that looks like data"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + line_end for text in [header, *records]).encode())
    return str(path)


@pytest.mark.parametrize(
    "parse, cases", [(parse_integer, INTEGERS), (parse_timestamp, TIMESTAMPS)]
)
def test_values_are_parsed_strictly(spark, parse, cases):
    df = make_dataframe(spark, "text", [(text,) for text in cases])
    assert dict(collect_rows(df.select("text", parse(col("text"))))) == cases


@pytest.mark.parametrize("extra", [[], *([record] for record in EDGE_CASE_RECORDS)])
def test_both_readers_validate_records_consistently(spark, tmp_path, extra):
    cases = extra + RECORDS
    path = write_file(tmp_path / "feed.csv", [case[0] for case in cases])
    assert_same_rows(
        read_feed(spark, [path], "age_group"), [case[1:] for case in cases]
    )


def test_plain_files_are_loaded_without_a_shuffle(spark, tmp_path):
    path = write_file(tmp_path / "feed.csv", [case[0] for case in RECORDS])
    assert "Exchange" not in physical_plan(read_feed(spark, [path], "age_group"))


def test_column_pruning_does_not_change_valid_row_count(spark, tmp_path):
    path = write_file(tmp_path / "feed.csv", [case[0] for case in RECORDS])
    valid_df = select_valid_records(read_feed(spark, [path], "age_group"), "age_group")
    assert (
        valid_df.count()
        == len(valid_df.select("id").collect())
        == len(valid_df.collect())
        == 10
    )


@pytest.mark.parametrize(
    "alphabet, line_end",
    [
        pytest.param('ab ,"\\\t#\x01\x85\u2028é🎬\uffff', "\n", id="plain records"),
        pytest.param('a,"\0', "\n", id="zero characters"),
        pytest.param('a,"\n\n\r\\N', "\n", id="line breaks"),
        pytest.param('a,"', "\r\n", id="plain records ending in CR LF"),
        pytest.param('a,"\n\r', "\r\n", id="line breaks and CR LF"),
    ],
)
def test_arbitrary_text_round_trips_across_input_splits(
    spark, tmp_path, alphabet, line_end
):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(200)))) for i in range(600)
    ]
    rows += [
        (i, "".join(rng.choices(alphabet, k=rng.randrange(4)))) for i in range(600)
    ]
    records = [
        f"{row_id},{csv_field(text, always_quote=chr(13) in text)}"
        for row_id, text in rows
    ]
    path = write_file(tmp_path / "feed.csv", records, line_end)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        validated_df = read_feed(spark, [path], "genres", crlf=line_end == "\r\n")
        assert_same_rows(select_valid_records(validated_df, "genres"), rows)


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_malformed_quote_affects_only_its_own_record(spark, tmp_path, split_bytes):
    # Either line of the last record could open or close a quote; only quote parity disambiguates.
    valid_rows = [
        (1, "two\nlines"),
        (2, "plain"),
        (3, "\nbreaks at both ends\n"),
        (4, ",\n,"),
    ]
    csv_rows = [f"{row_id},{csv_field(text)}" for row_id, text in valid_rows]
    # Deliberately malformed: a stray quote, which still loads, and two unterminated quotes.
    records = [
        '5,disk 5"',
        *csv_rows,
        '6,"cut off',
        "7,a",
        *csv_rows,
        '5,disk 5"',
        *csv_rows[::-1],
    ]
    path = write_file(tmp_path / "feed.csv", [*records, '8,"cut off', "7,a"])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        validated_df = read_feed(spark, [path], "genres")
        assert_same_rows(
            select_valid_records(validated_df, "genres"),
            valid_rows * 3 + [(5, 'disk 5"'), (7, "a")] * 2,
        )
        assert_same_rows(rejected(validated_df).select("id"), [(6,), (8,)])


def export(feed: str, file_name: str, csv_rows: list[str]) -> list[tuple]:
    numbered_rows = enumerate(["header", *csv_rows], start=1)
    return [
        (hash((file_name, i)), feed, file_name, i, text) for i, text in numbered_rows
    ]


def test_lines_inside_oversized_fields_are_not_loaded_as_records(spark, tmp_path):
    # Synthetic oversized fields whose embedded lines look like valid records.
    tags = "7,7,7,phantom,2024-01-01\n" * 12_000
    ratings = "7,7,7,5,2024-01-01\n" * 12_000
    at_limit = '1,1,1,"' + "\n" * MAX_LINE_BREAKS + '",2024-01-01'
    too_long = [
        f'2,1,1,"start\n{tags}end",2024-01-01',
        at_limit.replace("\n", "\n\n", 1),
    ]
    records = export(
        "tags", "t.csv", [at_limit, *too_long, f'3,1,1,"a\n{tags}b","c\n{tags}d",']
    )
    records += export(
        "ratings", "r.csv", ["1,1,1,4,", f'2,1,1,"5\n{ratings}",2024-01-01']
    )
    data_dir = write_sources(tmp_path, {"landing_records": records})

    report_df = staging_load(spark, data_dir).where("files > 0")
    assert_same_rows(report_df, [("tags", 1, 4, 1, 3), ("ratings", 1, 2, 1, 1)])
    assert collect_rows(stream_ratings_load(spark, data_dir)) == [
        ("r.csv", 1, 1, 4, None)
    ]
    reject_counts_df = (
        load_rejects(spark, data_dir)
        .groupBy("feed", "file_name", "reason", "column_name")
        .count()
    )
    assert ("tags", "t.csv", "too_long", "tags", 2) in collect_rows(reject_counts_df)
    assert_same_rows(
        landed_rejects_by_file(spark, data_dir), collect_rows(reject_counts_df)
    )


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    records = ["1,plain"] * 500 + ['2,"three\nshort\nlines"'] + ["3,plain"] * 500
    validated_df = read_feed(
        spark, [write_file(tmp_path / "feed.csv", records)], "genres"
    )
    assert len(validated_df.collect()) == 1001
    assert (
        0 < count_shuffled_rows(validated_df._jdf.queryExecution().executedPlan()) <= 3
    )


def test_read_fails_if_input_splits_change_between_scans(spark, tmp_path):
    path = write_file(tmp_path / "feed.csv", ['1,"two\nlines"'] * 20)
    validated_df = read_feed(spark, [path], "genres")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        with pytest.raises(Exception, match="cut anew"):
            validated_df.collect()


def test_arbitrary_landing_file_names_round_trip(spark, tmp_path):
    names = [
        "оценки_пользователей_за_январь.csv",
        "я" * 98 + ".csv",
        "%" * 255,
        "a" * 200 + "_+1",
    ]
    csv_rows = [f"1,1,1,{LARGEST},", f"2,1,1,{LARGEST},", f"3,1,1,{-LARGEST},"]
    records = [record for name in names for record in export("ratings", name, csv_rows)]
    data_dir = write_sources(tmp_path, {"landing_records": records})
    assert_same_rows(
        stream_ratings_load(spark, data_dir), [(n, 3, 0, LARGEST, None) for n in names]
    )
    assert collect_rows(staging_load(spark, data_dir).where("files > 0")) == [
        ("ratings", 4, 12, 12, 0)
    ]


def test_multiline_header_is_skipped(spark, tmp_path):
    path = write_file(tmp_path / "feed.csv", ["2,b"], header='1,"a\n3,b"')
    assert collect_rows(read_feed(spark, [path], "genres")) == [(2, "b", None, None)]


def test_large_file_is_written_in_chunks_and_reported_as_one_file(
    spark, tmp_path, warehouse
):
    csv_rows = ["id,name", *(f"{i},g" for i in range(9)), "bad"]
    records = [
        (i, "genres", "a b.csv", i, text) for i, text in enumerate(csv_rows, start=1)
    ]
    write_landing_files(
        source(spark, "landing_records", records[::-1]),
        str(tmp_path),
        records_per_piece=4,
    )

    assert (tmp_path / "genres" / "a%20b.csv").read_text() == "id,name\n0,g\n1,g\n2,g\n"
    assert (
        tmp_path / "genres" / "a%20b.csv+2"
    ).read_text() == "id,name\n7,g\n8,g\nbad\n"
    report_df = build_load_report(
        load_feeds(warehouse, str(tmp_path), ["genres", "users"])
    )
    assert_same_rows(report_df, [("genres", 1, 10, 9, 1), ("users", 0, 0, 0, 0)])


def test_landing_files_are_never_overwritten(spark, tmp_path):
    write_file(tmp_path / "genres" / "a.csv", ["1,kept"])
    with pytest.raises(FileExistsError):
        write_landing_files(
            source(spark, "landing_records", [(1, "genres", "a.csv", 1, "x")]),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["genres"]
    assert "kept" in (tmp_path / "genres" / "a.csv").read_text()


def test_reload_overwrites_staging_table(spark, tmp_path, warehouse):
    write_file(tmp_path / "genres.csv", ["1,a"])
    load_feed(warehouse, str(tmp_path), "genres")
    write_file(tmp_path / "genres" / "more.csv", ["2,b"])
    load_feed(warehouse, str(tmp_path), "genres")
    assert_same_rows(
        spark.table(f"{warehouse.database}.genres_staging"), [(1, "a"), (2, "b")]
    )


@pytest.mark.parametrize("folder", ["mistyped", "."])
def test_missing_feed_raises_file_not_found(tmp_path, warehouse, folder):
    with pytest.raises(FileNotFoundError, match="genres.csv"):
        load_feed(warehouse, str(tmp_path / folder), "genres")


def test_rejected_records_are_quarantined_with_line_numbers(tmp_path, warehouse):
    for feed in FEEDS:
        (tmp_path / feed).mkdir()
    path = write_file(tmp_path / "genres.csv", ['1,"two\nlines"', 'x,"two\nmore"', "3"])
    assert_same_rows(
        quarantine_landed(warehouse, str(tmp_path)),
        [
            (
                "genres",
                "genres.csv",
                f"file:{path}",
                4,
                "bad_integer",
                "id",
                'x,"two\nmore"',
            ),
            ("genres", "genres.csv", f"file:{path}", 6, "field_count", None, "3"),
        ],
    )
