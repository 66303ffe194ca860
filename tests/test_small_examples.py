"""Tests for text, team, payroll and calendar transforms on small, hand-checkable inputs."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

from kerbstone import accounting, stations, teams, words
from kerbstone.devices.values import reorder_log
from kerbstone.functions.times import HOUR
from tests.support import NOW, assert_rows_equal, make_df, collect_sorted_rows


def test_most_common_word_excludes_stop_words_and_breaks_ties_alphabetically(spark):
    documents = [
        (1, "Rain, RAIN; the road, the rain, the the"),
        (2, "b a"),
        (3, "the"),
        (4, None),
    ]
    result_df = words.get_most_common_words(
        make_df(spark, "documents", documents), "doc_id", ["the"]
    )
    assert_rows_equal(result_df, [(1, "rain", 3), (2, "a", 1)])


def test_anagram_grouping_respects_letter_counts(spark):
    groups_df = words.group_anagrams(
        make_df(spark, "documents", [(1, "Stop pots stop stoop")])
    )
    assert_rows_equal(
        groups_df, [("opst", ["pots", "stop"], 2, 3), ("oopst", ["stoop"], 1, 1)]
    )


def test_text_lines_are_sorted_and_numeric_lines_keep_their_order(spark):
    lines = [
        ("t", "8 1"),
        ("u", "on"),
        ("t", "3 6"),
        ("t", "-1"),
        ("t", "on"),
        ("t", ""),
    ]
    records = [
        (record_id, NOW, topic, None, value)
        for record_id, (topic, value) in enumerate(lines)
    ]
    log_df = reorder_log(make_df(spark, "device_records", records)).orderBy(
        "line_number"
    )
    assert [row.line for row in log_df.collect()] == [
        "t -1",
        "t on",
        "u on",
        "t 8 1",
        "t 3 6",
    ]


def test_nesting_members_and_sponsors_avoids_join_fanout(spark):
    nested_df = teams.teams_with_members_and_sponsors(
        make_df(spark, "teams", [(1, "red"), (2, None)]),
        make_df(
            spark, "team_members", [(8, "b", 1, 1), (7, "a", 1, 1), (9, "c", 1, None)]
        ),
        make_df(spark, "team_sponsors", [(5, "x", 1), (6, "x", 1), (4, "y", 3)]),
    )
    assert_rows_equal(
        nested_df,
        [(1, "red", [(7, "a"), (8, "b")], [(5, "x"), (6, "x")]), (2, None, [], [])],
    )


def test_counts_age_pairs_in_large_team_without_materializing_them(spark):
    members_df = spark.range(200_000).selectExpr(
        "id AS member_id", "45 AS age", "1L AS team_id"
    )
    assert_rows_equal(
        teams.count_age_pairs(members_df, 90), [(1, 0, 1, 200_000 * 199_999 // 2)]
    )


def test_overtime_on_weekdays_and_weekends(spark):
    friday = date(2026, 3, 13)
    saturday = date(2026, 3, 14)
    expected = [
        (friday, 480, 3360, 0, 3360),
        (friday, 481, 3367, 3, 3370),
        (saturday, 1, 7, 3, 10),
    ]
    shifts_df = make_df(
        spark, "work_date date, minutes_worked bigint", [row[:2] for row in expected]
    )
    assert_rows_equal(accounting.with_pay(shifts_df, rate=7), expected)


def test_amounts_are_rounded_as_decimals_and_summed_exactly(spark):
    line_items_df = make_df(
        spark, "price double, off double", [(0.1, 0.0)] * 10 + [(1.005, 0.145)]
    )
    totals_df = accounting.sum_gross_and_net(line_items_df, [], "price", "off")
    assert collect_sorted_rows(totals_df) == [(11, Decimal("2.01"), Decimal("1.8585"))]


def test_dst_start_day_has_23_hours(spark):
    local_midnight = datetime(2026, 3, 7, 8, tzinfo=UTC)
    readings = [
        ("coast", "air", "t", local_midnight + hour * HOUR, float(hour))
        for hour in range(71)
    ]
    means_df = stations.compute_local_daily_means(
        make_df(spark, "station_readings", readings), ["US/Pacific"]
    )
    assert_rows_equal(
        means_df.select("local_date", "readings", "mean_value"),
        [
            (date(2026, 3, 7), 24, 11.5),
            (date(2026, 3, 8), 23, 35.0),
            (date(2026, 3, 9), 24, 58.5),
        ],
    )


def test_window_means_support_custom_duration_offset_and_empty_windows(spark):
    values_by_hour = {0: 1.0, 1: 2.0, 6: 4.0, 13: 8.0}
    readings = [
        ("coast", "air", "t", NOW + hour * HOUR, value)
        for hour, value in values_by_hour.items()
    ]
    readings_df = make_df(spark, "station_readings", readings)
    means_df = stations.compute_window_means(
        readings_df, every=6 * HOUR, offset=HOUR, keep_empty=True
    )
    assert_rows_equal(
        means_df.select("window_start", "mean_value"),
        [
            (NOW + hour * HOUR, mean)
            for hour, mean in {-5: 1.0, 1: 3.0, 7: None, 13: 8.0}.items()
        ],
    )
