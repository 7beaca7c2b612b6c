"""Tests for streaming jobs across restarts, with late, duplicate and out-of-order input."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from riskvane.operators.scoring import monthly_scorecard, compute_weighted_scores
from riskvane.operators.signals import compute_monthly_means, monthly_signals
from riskvane.queries.dataset import Dataset
from riskvane.schemas import INPUT_TABLES
from riskvane.storage import relations
from riskvane.storage.commits import CommitLog
from riskvane.streaming.observations import (
    start_cleaning,
    start_decisions,
    start_monthly_means,
)
from riskvane.streaming.prices import start_price_bars
from riskvane.streaming.replies import read_live_observations, start_ingest
from riskvane.streaming.revisions import (
    start_current_values,
    start_release_delays,
    start_revision_alerts,
)
from riskvane.streaming.runner import await_all, read_stream, start
from tests.support import (
    make_arrow_table,
    config,
    with_read_counter,
    listing,
    observations,
    make_response,
    make_response_body,
    collect_rows,
    count_scanned_rows,
    series,
    stopped_before_write,
    utc,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes any given rows to a new input file and opens a new stream over all files."""

    def land_rows(table_name, *rows):
        if rows:
            file_index = len(list(tmp_path.iterdir()))
            pq.write_table(
                make_arrow_table(INPUT_TABLES[table_name], rows),
                tmp_path / f"{file_index}.parquet",
            )
        return read_stream(spark, table_name, str(tmp_path))

    return land_rows


def make_revision(revision_id, observation_date, value, delay_hours=0):
    return (
        revision_id,
        "a",
        observation_date,
        value,
        utc(2024, 3, revision_id),
        utc(2024, 3, revision_id, delay_hours),
    )


def test_replay_delivers_table_exactly_once_in_multiple_batches(spark, store, odd_dir):
    dataset, batch_sizes = Dataset(spark, odd_dir), []
    for _ in range(2):
        stream_df = dataset.stream("revisions", store)
        start(
            stream_df,
            store,
            "count",
            lambda batch_df: batch_sizes.append(batch_df.count()),
            every=None,
        ).awaitTermination()

    assert (
        len(batch_sizes) == 3
        and min(batch_sizes) > 0
        and sum(batch_sizes) == dataset.table("revisions").count()
    )


def test_cleaning_resumes_without_losing_or_duplicating_rows(store, land):
    for rows in ([(" a", JANUARY, 1.0), ("a", None, 2.0)], [], [(" a", JANUARY, 1.0)]):
        await_all(start_cleaning(land("observations", *rows), store))

    assert collect_rows(
        store.read(relations.STREAMED_OBSERVATIONS), "indicator_id"
    ) == [("A",), ("A",)]
    assert collect_rows(store.read(relations.REJECTED_OBSERVATIONS), "reason") == [
        ("missing date",)
    ]


def test_query_failure_stops_concurrent_queries(store, land):
    stream_df = land("observations", ("A", JANUARY, 1.0))
    healthy_query = start(
        stream_df, store, "healthy", lambda batch_df: None, every="1 second"
    )
    failing_query = start(
        stream_df,
        store,
        "failing",
        lambda batch_df: batch_df.select("no_such_column"),
        every="1 second",
    )

    with pytest.raises(Exception, match="no_such_column"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_stream_reads_file_with_old_modification_time(store, land, tmp_path):
    batch_sizes = []
    for _ in range(2):
        stream_df = land("observations", ("A", JANUARY, 1.0))
        if batch_sizes:
            os.utime(tmp_path / "1.parquet", (0, 0))
        start(
            stream_df,
            store,
            "count",
            lambda batch_df: batch_sizes.append(batch_df.count()),
            every=None,
        ).awaitTermination()

    assert batch_sizes == [1, 1]


def test_monthly_means_count_late_row_once_after_restart(store, land):
    def run_stream(*rows):
        start_monthly_means(land("observations", *rows), store).awaitTermination()
        return collect_rows(store.read(relations.LIVE_MONTHLY_MEANS))

    run_stream(("A", JANUARY, 1.0, utc(2024, 1, 2)), ("A", date(2030, 1, 1), 5.0))
    with stopped_before_write(1):
        run_stream(("a", date(2024, 1, 9), 2.0, utc(2031, 1, 1)))

    assert run_stream() == [
        ("A", JANUARY, 2, 1.5, utc(2031, 1, 1)),
        ("A", date(2030, 1, 1), 1, 5.0, None),
    ]


def test_late_row_in_base_month_updates_dependent_decision(spark, store, land):
    def run_stream(as_of, *rows):
        config_df = config(spark, listing("A"), listing("B"))
        start_decisions(
            land("observations", *rows), config_df, store, as_of
        ).awaitTermination()
        return collect_rows(
            store.read(relations.MONTHLY_DECISIONS), "month", "regime", "avg_risk_score"
        )

    assert run_stream(FEBRUARY, *series("A", [100] * 13), *series("B", [100] * 13))[
        12:
    ] == [(JANUARY, "NEUTRAL", 0)]
    with stopped_before_write(3):
        run_stream(FEBRUARY, ("A", date(2023, 1, 20), 50.0))
    three_years_later = date(2027, 1, 1)
    assert run_stream(three_years_later) == [(JANUARY, "RISK_OFF", -1)]


def test_incremental_scorecard_matches_full_rebuild_and_updates_only_affected_subtotals(
    spark, store, land
):
    indicator_ids = ["JOBLESS_RATE", "RISK_SPREAD", "PRICE_LEVEL", *"ABCDEFG"]
    config_df = config(
        spark, *map(listing, indicator_ids), listing("A", "CREDIT"), listing("B")
    )
    first_batch = [
        row
        for i, indicator_id in enumerate(indicator_ids)
        for row in series(indicator_id, [100] * 12 + [80 + 5 * i])
    ]
    processed_rows = []
    for batch in (first_batch, [("RISK_SPREAD", date(2024, 1, 9), 300.0)]):
        start_decisions(
            land("observations", *batch), config_df, store, FEBRUARY
        ).awaitTermination()
        processed_rows += batch
        signals_df = monthly_signals(
            compute_monthly_means(observations(spark, processed_rows)), FEBRUARY
        )
        expected_df = monthly_scorecard(
            compute_weighted_scores(signals_df, config_df)
        ).drop("calculated_at")
        assert collect_rows(
            store.read(relations.MONTHLY_SCORECARD).drop("calculated_at")
        ) == collect_rows(expected_df)

    _, (latest_commit, _) = store.commits(relations.LIVE_SUBTOTALS).current()
    assert spark.read.parquet(latest_commit).count() == 13


def test_late_quote_updates_open_price_while_query_is_running(store, land):
    query = start_price_bars(
        land("market_prices", ("t", date(2024, 1, 20), 5.0)),
        store,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        land(
            "market_prices",
            ("T", date(2024, 1, 2), 7.0),
            ("T", date(2024, 1, 9), 3.0),
            ("T", JANUARY, -1.0),
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_rows(store.read(relations.LIVE_PRICE_BARS)) == [
        ("T", JANUARY, 7, 7, 3, 5, 3)
    ]


def test_current_values_fall_back_on_withdrawal_and_ignore_stale_revisions(store, land):
    def run_stream(*rows):
        start_current_values(land("revisions", *rows), store).awaitTermination()
        return collect_rows(
            store.read(relations.CURRENT_VALUES), "observation_date", "value"
        )

    assert run_stream(
        make_revision(1, JANUARY, 1.0), make_revision(2, FEBRUARY, 2.0)
    ) == [(FEBRUARY, 2.0)]
    with stopped_before_write(2):
        run_stream(make_revision(5, FEBRUARY, None))
    assert run_stream() == [(JANUARY, 1.0)]
    assert (
        run_stream(make_revision(3, FEBRUARY, 3.0), make_revision(6, JANUARY, None))
        == []
    )


def test_late_revisions_retract_stale_alert_and_raise_new_alert(store, land):
    def run_stream(*rows):
        start_revision_alerts(land("revisions", *rows), store).awaitTermination()
        return collect_rows(
            store.read(relations.REVISION_ALERTS), "previous_revision_id", "revision_id"
        )

    assert run_stream(
        make_revision(2, JANUARY, 100.0), make_revision(4, JANUARY, 115.0)
    ) == [(2, 4)]
    with stopped_before_write(2):
        run_stream(
            make_revision(3, JANUARY, 108.0),
            make_revision(1, JANUARY, 50.0),
            make_revision(2, JANUARY, 100.0),
        )
    assert run_stream() == [(1, 2)]


def test_redelivered_revision_is_detected_after_restart(store, land):
    late_revision = make_revision(1, JANUARY, 1.0, delay_hours=2)
    for _ in range(2):
        start_release_delays(land("revisions", late_revision), store).awaitTermination()

    assert collect_rows(store.read(relations.RELEASE_DELAYS)) == [
        (date(2024, 3, 1), 2, 1, 1, 7200.0)
    ]


def test_ingest_scans_config_and_new_rows_once(
    paged_store, tmp_path, land, monkeypatch
):
    spark = paged_store.spark
    original_write = CommitLog.write
    files_read = []

    def spy_write(commit_log, rows, kind, **options):
        files_read.extend(rows.inputFiles())
        return original_write(commit_log, rows, kind, **options)

    monkeypatch.setattr(CommitLog, "write", spy_write)
    initial_count = 1
    ingested_count = 1000
    page_size = 100
    # The provider response is synthetic test data.
    land(
        "provider_responses",
        make_response(
            1, "A", make_response_body(*[("2024-01-01", "2")] * ingested_count)
        ),
    )
    stream_df = read_stream(spark, "provider_responses", str(tmp_path))
    config_df, config_reads = with_read_counter(config(spark, listing("A")))
    start_ingest(
        stream_df,
        config_df,
        observations(spark, series("A", [1])),
        paged_store,
        FEBRUARY,
    ).awaitTermination()

    assert config_reads.value == 1
    assert not any(relations.LIVE_OBSERVATIONS.name in path for path in files_read)
    assert (
        count_scanned_rows(paged_store, relations.LIVE_OBSERVATIONS)
        <= initial_count + ingested_count + page_size
    )
    assert (
        collect_rows(read_live_observations(paged_store), "value")
        == [(2.0,)] * ingested_count
    )


@pytest.mark.parametrize("sharing", [1, 2500])
def test_duplicate_and_null_config_ids_do_not_duplicate_responses(
    spark, store, land, sharing
):
    aliases = [f"ALIAS_{i:04d}" for i in range(sharing)]
    config_df = config(
        spark,
        listing("B"),
        *(
            listing(indicator_id, provider_id="P")
            for indicator_id in ("A", " a", None, *aliases)
        ),
    )
    existing_df = observations(
        spark,
        [(indicator_id, JANUARY, 1.0) for indicator_id in (None, "A", "B", "C", "C")],
    )
    # The provider responses are synthetic test data.
    responses = (
        make_response(1, "P", make_response_body(("2024-01-01", "2"))),
        make_response(2, "B", make_response_body()),
        make_response(3, "C", make_response_body()),
    )
    start_ingest(
        land("provider_responses", *responses), config_df, existing_df, store, FEBRUARY
    ).awaitTermination()
    replaced_rows = [(indicator_id, 2.0) for indicator_id in ("A", *aliases)]

    assert collect_rows(read_live_observations(store), "indicator_id", "value") == [
        (None, 1.0),
        *replaced_rows,
        *[("C", 1.0)] * 2,
    ]
    assert collect_rows(store.read(relations.APPLIED_REPLIES)) == [
        *((indicator_id, 1) for indicator_id, _ in replaced_rows),
        ("B", 2),
    ]


@pytest.mark.parametrize("stop_at", [2, 4])
def test_only_newer_successful_response_replaces_series(spark, store, land, stop_at):
    existing_df = observations(
        spark, [(indicator_id, JANUARY, 1.0) for indicator_id in "ABC"]
    )

    def run_stream(*rows):
        config_df = config(spark, *map(listing, "ABC"))
        start_ingest(
            land("provider_responses", *rows), config_df, existing_df, store, FEBRUARY
        ).awaitTermination()
        return collect_rows(read_live_observations(store), "indicator_id", "value")

    def make_body(value):
        return make_response_body(("2024-01-01", value))

    with stopped_before_write(stop_at):
        run_stream(
            make_response(5, "A", make_body("5")),
            make_response(6, "B", None, status=500),
            make_response(7, "C", make_response_body()),
        )
    assert run_stream() == [("A", 5.0), ("B", 1.0)]
    assert run_stream(
        make_response(1, "A", make_body("9")),
        make_response(2, "B", make_body("2")),
        make_response(3, "C", make_body("9")),
    ) == [
        ("A", 5.0),
        ("B", 2.0),
    ]
    assert collect_rows(
        store.read(relations.FAILED_REPLIES), "response_id", "error"
    ) == [(6, "HTTP status 500")]
    assert collect_rows(store.read(relations.APPLIED_REPLIES)) == [
        ("A", 5),
        ("B", 2),
        ("C", 7),
    ]
