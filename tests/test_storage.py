"""Tests for atomic writes, catalog registration, keyed tables and scratch storage."""

from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from riskvane import schemas
from riskvane.operators import joins
from riskvane.plans.layers import MODEL_DATE_COLUMNS, publish_layers, open_publication
from riskvane.rules import Rules
from riskvane.storage import commits, scratch
from riskvane.storage.relations import (
    CONFIG_INDICATORS,
    MARKET_PRICES,
    OBSERVATIONS,
    Relation,
)
from riskvane.storage.store import Store
from tests.support import (
    make_arrow_table,
    config,
    make_df,
    listing,
    observations,
    collect_rows,
    series,
)

PLAIN = Relation("gold", "plain", "name string, amount int")
KEYED = Relation("gold", "keyed", PLAIN.schema, key=("name",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, PLAIN.schema, values)


def test_failed_write_leaves_table_unchanged(store, rows):
    original_df = store.replace(PLAIN, rows(("a", 1)))
    failing_df = (
        rows(("b", 1), ("c", 0))
        .repartition(2)
        .selectExpr("name", "int(1 div amount) AS amount")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.replace(PLAIN, failing_df)

    assert collect_rows(store.read(PLAIN)) == [("a", 1)]
    assert collect_rows(store.replace(PLAIN, rows(("d", 4)))) == [("d", 4)]
    assert collect_rows(original_df) == [("a", 1)]


def test_new_catalog_reads_latest_committed_version(spark, tmp_path, rows):
    location = tmp_path / "team's store"
    writer = Store(spark, str(location), prefix="writer_")
    for amount in (1, 2, 3):
        writer.replace(PLAIN, rows(("a", amount)))
    oldest_dir, _, uncommitted_dir = sorted((location / "gold" / "plain").iterdir())
    (uncommitted_dir / "_SUCCESS").unlink()
    reader = Store(spark, str(location), prefix="reader_")

    assert (
        collect_rows(reader.read(PLAIN))
        == collect_rows(spark.table("reader_gold.plain"))
        == [("a", 2)]
    )
    assert [Path(folder).name for folder in reader.commits(PLAIN).superseded()] == [
        oldest_dir.name
    ]


def test_replacing_raw_table_updates_views_but_not_tables_or_source_files(
    spark, store, tmp_path
):
    source_path = tmp_path / "observations.parquet"
    pq.write_table(
        make_arrow_table(schemas.OBSERVATIONS, series("a", [1])), source_path
    )
    store.adopt(OBSERVATIONS, str(source_path))
    store.replace(CONFIG_INDICATORS, config(spark, listing("A")))
    publish_layers(store, date(2024, 1, 15))
    model_names = [
        "bronze.clean_observations",
        "silver.monthly_signals",
        "gold.monthly_scorecard",
    ]

    def get_row_counts():
        return [
            spark.sql(f"SELECT * FROM {store.prefix}{name}").count()
            for name in model_names
        ]

    assert get_row_counts() == [1, 1, 1]
    store.replace(OBSERVATIONS, observations(spark, series("a", [1, 2, 3])))
    store.adopt(OBSERVATIONS, str(source_path))
    assert get_row_counts() == [3, 3, 1]
    assert pq.read_table(source_path).num_rows == 1


def test_replace_rejects_schema_mismatch(store, rows):
    with pytest.raises(Exception, match="amount"):
        store.replace(PLAIN, rows(("a", 1)).drop("amount"))


@pytest.mark.parametrize("compact_after", [2, 99])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, rows, compact_after
):
    store = Store(spark, str(tmp_path), compact_after=compact_after)
    table = store.keyed(KEYED)
    table.initialize(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4), (None, 5)))
    table.upsert(rows(("a", 6), ("d", 7), ("e", 8)), clear=rows(("a",), ("b",)))
    table.upsert(rows(("d", 9), ("d", 9)), clear=rows(("a",), ("e",)))
    table.upsert(rows(("e", 10)))
    table.initialize(rows(("too late", 0)))

    assert collect_rows(table.read()) == [
        (None, 5),
        ("c", 4),
        ("c", 4),
        ("d", 9),
        ("d", 9),
        ("e", 10),
    ]
    assert len(store.commits(KEYED).current()[1]) == 3 % compact_after


@pytest.mark.parametrize("compact_after, filler", [(99, 0), (3, 0), (3, 50_000)])
def test_upserts_with_and_without_key_lists_can_be_mixed_and_compacted(
    spark, tmp_path, rows, compact_after, filler
):
    table = Store(spark, str(tmp_path), compact_after=compact_after).keyed(KEYED)
    filler_df = spark.range(filler).selectExpr(
        "string(id) AS name", "int(-id) AS amount"
    )
    table.initialize(
        rows(("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, 5)).union(filler_df)
    )
    table.upsert(rows(("a", 6)))
    table.upsert(
        rows(("b", 7), ("b", 7), ("e", 8)),
        clear=rows(("b",), ("b",), ("c",), ("e",)),
        listed=True,
    )
    table.upsert(rows(), clear=rows(), listed=True)
    table.upsert(rows(("d", 9)), clear=rows(("d",), ("e",)), listed=True)

    assert collect_rows(table.read().filter("amount > 0")) == [
        (None, 5),
        ("a", 6),
        ("b", 7),
        ("b", 7),
        ("d", 9),
    ]
    with pytest.raises(ValueError, match="needs its keys"):
        table.upsert(rows(("a", 1)), listed=True)


def test_held_persists_to_disk_only_and_unpersists_on_failure(spark, rows):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(RuntimeError), scratch.held(rows(("a", 1))) as persisted_df:
        assert (
            persisted_df.storageLevel.useDisk
            and not persisted_df.storageLevel.useMemory
        )
        raise RuntimeError("stopped on purpose")

    assert (
        not persisted_df.storageLevel.useDisk
        and spark.conf.get(conf_key) == original_value
    )


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, rows
):
    store = Store(spark, str(tmp_path), compact_after=2)
    table = store.keyed(KEYED)
    commit_log = store.commits(KEYED)
    table.initialize(
        spark.range(50_000).selectExpr("string(id) AS name", "int(id) AS amount")
    )
    snapshot, _ = commit_log.current()
    table.upsert(rows(("1", -1)), clear=rows(("0",)))
    table.upsert(rows(("1", -2), ("2", -3)))
    table.upsert(rows(("2", -4)))

    assert collect_rows(table.read().filter("amount < 4")) == [
        ("1", -2),
        ("2", -4),
        ("3", 3),
    ]
    assert commit_log.current()[0] == snapshot and len(commit_log.current()[1]) == 1
    assert len(commit_log.superseded()) == 4


@pytest.fixture
def divided(spark, tmp_path, monkeypatch):
    """Return a session with broadcast joins disabled and a partitioned, bucketed keyed table with two upserts."""
    monkeypatch.setattr(commits, "FILE_BYTES", 1000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Store(session, str(tmp_path)).keyed(
        Relation("gold", "divided", PLAIN.schema, key=("name", "amount"))
    )
    table.initialize(
        scratch.materialize(
            session.range(4000).selectExpr(
                "string(id % 100) AS name", "int(id) AS amount"
            )
        )
    )
    table.upsert(make_df(session, PLAIN.schema, [("7", -1), ("8", -1)]))
    table.upsert(
        make_df(session, PLAIN.schema, [("7", -1)]),
        clear=make_df(session, PLAIN.schema, [("7", 7)]),
    )
    return session, table


def test_keyed_table_read_scans_snapshot_once_without_shuffling_it(divided):
    merged_df = divided[1].read()
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    between_join_and_scan = plan.partition("LeftAnti")[2].partition("FileScan")[0]

    assert plan.count("Bucketed: true") == 1 and "Exchange" not in between_join_and_scan
    assert collect_rows(merged_df) == sorted(
        [("7", -1), ("8", -1), *((str(n % 100), n) for n in range(4000) if n != 7)]
    )


def test_single_series_read_prunes_other_partitions(divided):
    session, table = divided
    series_df = table.read_for(make_df(session, "name string", [("7",)]))

    assert collect_rows(series_df, "amount") == [
        (-1,),
        *((n,) for n in range(107, 4000, 100)),
    ]
    assert len({Path(path).parent.name for path in series_df.inputFiles()}) == 1
    assert len({Path(path).parent.name for path in table.read().inputFiles()}) == 3


def test_large_first_upsert_creates_partitioned_snapshot(spark, store, monkeypatch):
    monkeypatch.setattr(commits, "FILE_BYTES", 4000)
    store.keyed(KEYED).upsert(
        spark.range(4000).selectExpr("string(id) AS name", "int(id) AS amount")
    )
    snapshot, changes = store.commits(KEYED).current()

    assert commits.Layout.of(KEYED.key, snapshot).parts > 1 and not changes
    assert store.read(KEYED).count() == 4000


def test_keyed_table_exists_after_upsert_without_stale_catalog_entry(
    spark, store, rows
):
    assert not store.has(KEYED)
    store.keyed(KEYED).upsert(rows(("a", 1)))
    assert store.has(KEYED)

    store.keyed(KEYED).compact()
    assert store.has(KEYED) and not spark.catalog.tableExists(store.name(KEYED))
    with pytest.raises(ValueError, match="keyed"):
        store.replace(KEYED, rows())


def test_retention_expires_only_superseded_versions_from_current_run(
    spark, tmp_path, rows
):
    Store(spark, str(tmp_path)).keyed(KEYED).upsert(rows(("old", 0)))
    table = Store(spark, str(tmp_path), compact_after=2, retention=timedelta(0)).keyed(
        KEYED
    )
    for amount in range(7):
        assert collect_rows(table.upsert(rows(("a", amount)))) == [("a", amount)]
    folders = sorted(folder.name for folder in (tmp_path / "gold" / "keyed").iterdir())

    assert collect_rows(table.read()) == [("a", 6), ("old", 0)]
    assert len(folders) <= 5 and folders[0].startswith("0000000001")


def test_new_session_opens_all_models_with_published_as_of_date_and_rules(
    spark, store, tmp_path
):
    pq.write_table(
        make_arrow_table(schemas.MARKET_PRICES, series("t", [1])),
        tmp_path / "prices.parquet",
    )
    store.adopt(MARKET_PRICES, str(tmp_path / "prices.parquet"))
    store.replace(OBSERVATIONS, observations(spark, series("a", [1, 2, 3])))
    store.replace(CONFIG_INDICATORS, config(spark, listing("A")))
    publish_layers(store, date(2023, 3, 15), rules=Rules(signal_months=2))
    store.append(OBSERVATIONS, observations(spark, series("a", [4], date(2023, 4, 1))))

    reader_session = spark.newSession()
    _, as_of, rules = open_publication(reader_session, store.location, prefix="later_")

    assert (as_of, rules) == (date(2023, 3, 15), Rules(signal_months=2))
    assert [
        reader_session.table(f"later_{model.layer}.{model.name}").count()
        for model in MODEL_DATE_COLUMNS
    ] == [4, 1, 3, 2, 2]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, rows):
    materialized_df = scratch.materialize(rows(("a", 1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert collect_rows(materialized_df) == [("a", 1)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialize_result_deletes_only_intermediate_tables(rows):
    input_df = scratch.materialize(rows(("a", 1)))
    intermediate_files = []

    def build():
        intermediate_df = scratch.materialize(input_df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert (
        collect_rows(scratch.materialize_result(build))
        == collect_rows(input_df)
        == [("a", 1)]
    )
    assert intermediate_files and not any(
        Path(path.removeprefix("file://")).exists() for path in intermediate_files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
