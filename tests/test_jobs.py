"""Tests for batch job validation, console output and persisted data."""

from datetime import date, datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, second

from shoptide.jobs import daily_counts
from shoptide.jobs.archive_ranking import rank_archive
from shoptide.jobs.category_export import export_counts, read_exports
from shoptide.jobs.category_report import preview_table, report_top_categories
from shoptide.jobs.visit_load import load_visits
from shoptide.operators.cleaning import compare_times
from shoptide.operators.records import unpack_fields
from shoptide.operators.touches import explode_actions
from shoptide.session import session_settings
from shoptide.sources.schemas import VISITS, InputError
from tests.support import make_dataframe, collect_sorted_rows, make_action


def list_parquet_files(directory):
    return sorted(path.name for path in directory.glob("*.parquet"))


@pytest.fixture
def shop(spark):
    """Register views with boundary dates and ages and a duplicate user. Category 99 marks rows to be filtered out."""
    actions = [
        (15, 1, 7, None, None),
        (18, 2, 7, "", ""),
        (16, 1, 0, "7,8,8", None),
        (16, 2, None, "10,", "10,0"),
        (17, 5, 8, None, None),
        (17, 1, None, "9,,x", "11"),
        *[
            (day, user, 99, None, None)
            for day, user in [(14, 1), (19, 1), (16, 3), (16, 4), (16, 6)]
        ],
    ]
    visits = [
        make_action(
            user=user, click=click, order=order, pay=pay, visit_date=f"2017-10-{day}"
        )
        for day, user, click, order, pay in actions
    ]
    users = [
        {"user_id": user, "age": age}
        for user, age in [(1, 20), (2, 40), (3, 19), (4, 41), (5, 30), (5, 30)]
    ]
    make_dataframe(spark, "user_visits", visits).createOrReplaceTempView("shop_visits")
    make_dataframe(spark, "user_info", users).createOrReplaceTempView("shop_users")
    return "shop_visits", "shop_users", "2017-10-15", "2017-10-18"


def test_category_report_ranks_and_prints(spark, shop, capsys):
    top_categories = collect_sorted_rows(report_top_categories(spark, *shop))
    expected = [
        (8, 2, 2, 0),
        (7, 2, 1, 0),
        (10, 0, 1, 1),
        (9, 0, 1, 0),
        (0, 0, 0, 1),
        (11, 0, 0, 1),
    ]
    assert [row[1:5] for row in top_categories] == expected
    assert top_categories[0][5] == "categoryid=8|clickCount=2|orderCount=2|payCount=0"
    stdout = capsys.readouterr().out
    assert stdout.splitlines()[-6:] == [row[5] for row in top_categories]
    assert "Skipped 2 list pieces that are no ids" in stdout and "session_id" in stdout


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_preview_finds_the_only_cohort_member_with_visits(
    spark, capsys, broadcast_limit
):
    spark.range(20_000).selectExpr(
        "id AS user_id", "30 AS age"
    ).createOrReplaceTempView("many_users")
    rows = [make_action(session="outsider", user=-1)] * 50 + [
        make_action(session="last member", user=19_999)
    ] * 50
    make_dataframe(spark, "user_visits", rows).createOrReplaceTempView("few_visits")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        report_top_categories(
            spark, "few_visits", "many_users", "2017-10-16", "2017-10-16"
        )
    stdout = capsys.readouterr().out
    assert stdout.count("last member") == 10 and "outsider" not in stdout


def test_strict_category_report_fails_on_invalid_ids_only_within_date_range(
    spark, shop
):
    with pytest.raises(InputError, match="2 list pieces that are no ids"):
        report_top_categories(spark, *shop, strict=True)
    assert (
        report_top_categories(
            spark, *shop[:3], "2017-10-16", length=2, strict=True
        ).count()
        == 2
    )


def test_strict_explode_actions_fails_on_invalid_id_even_if_only_counted(spark):
    with pytest.raises(PySparkException, match="is not an id: ' 2'"):
        explode_actions(
            make_dataframe(spark, "user_visits", [make_action(pay="1, 2")]), strict=True
        ).count()
    assert (
        explode_actions(
            make_dataframe(spark, "user_visits", [make_action(click=3, pay="1,2,,")]),
            strict=True,
        ).count()
        == 3
    )


def test_preview_validates_table_existence_and_schema(spark, shop):
    assert preview_table(spark, "shop_visits", 3).count() == 3
    assert collect_sorted_rows(
        preview_table(spark, "shop_visits")
    ) == collect_sorted_rows(spark.table("shop_visits"))
    with pytest.raises(InputError, match="table nowhere is not in the catalog"):
        preview_table(spark, "nowhere")
    spark.table("shop_visits").withColumn("user_id", lit("1")).drop(
        "page_id"
    ).createOrReplaceTempView("altered")
    with pytest.raises(
        InputError,
        match="user_id is string, expected bigint; column page_id is missing",
    ):
        preview_table(spark, "altered")


def test_visit_load_writes_each_row_once_and_is_idempotent(spark, tmp_path):
    raw_df = make_dataframe(
        spark,
        "user_visits",
        [
            make_action(delay=9),
            make_action(delay=1),
            make_action(delay=1),
            make_action(90_000),
            make_action(visit_date=""),
            make_action(order="1,,2"),
        ],
    )
    for _ in range(2):
        load_visits(raw_df, "loaded_visits", "refused_visits", str(tmp_path))
        valid_df = spark.table("loaded_visits")
        rejected_df = spark.table("refused_visits")
        assert collect_sorted_rows(
            valid_df.select(*VISITS).union(rejected_df.select(*VISITS))
        ) == collect_sorted_rows(raw_df)
        assert collect_sorted_rows(
            valid_df.select("visit_date", second("received_at"))
        ) == [("2017-10-16", 1), ("2017-10-17", 0)]
        assert collect_sorted_rows(rejected_df.groupBy("status").count()) == [
            ("bad_date", 1),
            ("bad_list", 1),
            ("repeat", 2),
        ]
    assert list_parquet_files(tmp_path / "loaded_visits" / "visit_date=2017-10-17")

    extended_df = raw_df.union(
        make_dataframe(spark, "user_visits", [make_action(5), make_action(delay=9)])
    )
    counts = (
        load_visits(extended_df, "loaded_visits", "refused_visits")
        .groupBy("status")
        .sum("row_count")
    )
    assert collect_sorted_rows(counts) == [
        ("bad_date", 1),
        ("bad_list", 1),
        ("loaded", 3),
        ("repeat", 3),
    ]


def test_earlier_duplicate_replaces_loaded_row_without_rewriting_other_partitions(
    spark, tmp_path
):
    rows = [make_action(delay=5), make_action(90_000)]
    output_args = ("earliest_visits", "later_visits", str(tmp_path))
    load_visits(make_dataframe(spark, "user_visits", rows), *output_args)
    original_files = list_parquet_files(
        tmp_path / "earliest_visits" / "visit_date=2017-10-17"
    )

    counts = load_visits(
        make_dataframe(spark, "user_visits", [*rows, make_action(delay=2)]),
        *output_args,
    )
    assert collect_sorted_rows(counts.groupBy("status").sum("row_count")) == [
        ("loaded", 2),
        ("repeat", 1),
    ]
    assert collect_sorted_rows(
        spark.table("later_visits").select(second("received_at"))
    ) == [(5,)]
    assert (
        list_parquet_files(tmp_path / "earliest_visits" / "visit_date=2017-10-17")
        == original_files
    )


def test_daily_counts_merge_is_idempotent_across_retries_and_failures(
    spark, tmp_path, monkeypatch
):
    table = daily_counts.DailyCounts(spark, str(tmp_path))
    first_batch = make_dataframe(
        spark, "user_visits", [make_action(click=1), make_action(90_000, click=1)]
    )
    second_batch = make_dataframe(spark, "user_visits", [make_action(click=1, pay="2")])
    table.merge(first_batch, 1)
    original_files = list_parquet_files(tmp_path / "counts" / "visit_date=2017-10-17")

    replace_partitions = daily_counts.replace_partitions

    def fail_after_writing(*args):
        replace_partitions(*args)
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily_counts, "replace_partitions", fail_after_writing)
        table.merge(second_batch, 2)

    table = daily_counts.DailyCounts(spark, str(tmp_path))
    for batch, load_no in [(second_batch, 3), (second_batch, 2), (first_batch, 1)]:
        table.merge(batch, load_no)
    assert collect_sorted_rows(table.read()) == [
        (date(2017, 10, 16), 1, 3, 0, 0, 3),
        (date(2017, 10, 16), 2, 0, 0, 2, 3),
        (date(2017, 10, 17), 1, 1, 0, 0, 1),
    ]
    assert (
        list_parquet_files(tmp_path / "counts" / "visit_date=2017-10-17")
        == original_files
    )


def test_export_overwrites_only_its_run_date_and_defaults_to_today(spark, tmp_path):
    visits = make_dataframe(
        spark, "user_visits", [make_action(-1, click=1), make_action(0, click=2)]
    )
    export_counts(visits, str(tmp_path), "2017-10-16")
    export_counts(visits, str(tmp_path), "2017-10-17")
    export_counts(visits.limit(0), str(tmp_path), "2017-10-17")
    today = datetime.now(timezone.utc).date().isoformat()
    export_counts(visits, str(tmp_path))
    earlier_row, *current_rows = collect_sorted_rows(
        read_exports(spark, str(tmp_path)).drop("record")
    )
    assert earlier_row == ("2017-10-16", 1)
    assert [category for run_date, category in current_rows if run_date >= today] == [
        1,
        2,
    ] and len(current_rows) == 2


def test_incomplete_records_are_quarantined_unchanged(spark, tmp_path):
    texts = [
        "categoryid=1|clickCount=2|orderCount=3|payCount=4",
        "categoryid=1|clickCount=2",
        None,
    ]
    records = make_dataframe(
        spark,
        "packed_records",
        [{"record_id": n, "record": text} for n, text in enumerate(texts)],
    )
    assert collect_sorted_rows(rank_archive(records, f"{tmp_path}/bad")) == [
        (1, 1, 1, 2, 3, 4, texts[0])
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad")) == [
        (1, None, texts[1]),
        (2, None, None),
    ]


def test_unpack_fields_supports_custom_fields_and_delimiters(spark):
    records = make_dataframe(spark, "packed_records", [{"record": "a=1|b=2;b=3"}])
    assert collect_sorted_rows(
        unpack_fields(records, {"a": "x", "b": "y"}, ";").select("x", "y")
    ) == [(None, 3)]


def test_compare_times_accepts_a_column(spark):
    visits = make_dataframe(
        spark,
        "user_visits",
        [make_action(user=n, delay=delay) for n, delay in enumerate([0.5, 0, -1])],
    )
    result_df = compare_times(visits, "action_time", col("received_at")).select(
        "user_id", "is_before", "is_after"
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, False),
        (1, False, False),
        (2, False, True),
    ]
