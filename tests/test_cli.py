"""End-to-end CLI tests, from CSV config files to the latest decisions."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskvane import schemas
from riskvane.cli import main
from riskvane.storage.store import Store
from riskvane.streaming.replies import read_live_observations
from tests.support import make_arrow_table, month, make_response, make_response_body

EXAMPLES = Path(__file__).parents[1] / "examples"
PREFIXES = (f"cli{number}_" for number in itertools.count())


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a command runner bound to one store. Each call uses its own catalog prefix to simulate a new process."""

    def run_command(command, *options):
        store_args = [
            "--store",
            str(tmp_path / "store"),
            "--prefix",
            next(PREFIXES),
            "--as-of",
            "2024-03-15",
        ]
        return main([command, *store_args, *map(str, options)]), capsys.readouterr().out

    return run_command


@pytest.fixture
def lists(tmp_path):
    indicators_path = tmp_path / "indicators.csv"
    tickers_path = tmp_path / "tickers.csv"
    header = ",".join(schemas.column_names(schemas.CONFIG_INDICATORS))
    indicators_path.write_text(
        f"{header}\nCLAIMS,Claims,GROWTH,C1,HIGHER_IS_RISKIER,TRUE,\nBROKEN,line\n"
    )
    tickers_path.write_text(
        "ticker,asset_name,asset_class,is_active\nFUND,A fund,STOCKS,TRUE\n"
    )
    return "--indicators", indicators_path, "--tickers", tickers_path


def make_monthly_body(values):
    return make_response_body(
        *((month(2023, n).isoformat(), str(value)) for n, value in enumerate(values, 1))
    )


def write_responses_file(path, values):
    pq.write_table(
        make_arrow_table(
            schemas.PROVIDER_RESPONSES,
            [make_response(1, "C1", make_monthly_body(values))],
        ),
        path,
    )
    return path


def test_pipeline_commands_run_in_sequence(run, lists, tmp_path):
    members_path = tmp_path / "members.parquet"
    pq.write_table(
        make_arrow_table(schemas.WATCHLIST_MEMBERS, [(7, "CLAIMS")]), members_path
    )

    assert "2 fields, not 7" in run("load-config", *lists)[1]
    assert (
        "|ok "
        in run(
            "ingest",
            "--replies",
            write_responses_file(tmp_path / "replies.parquet", [100] * 12 + [105]),
        )[1]
    )
    assert "|2024-01-01|RISK_OFF|HIGH" in run("publish", "--rules", '{"band": 2}')[1]
    assert run("check")[0] == 0
    assert (
        "|silver   |view |2024-03-15|13 " in run("describe", "--as-of", "2040-01-01")[1]
    )
    assert run("latest", "--count", 1)[1].count("RISK_") == 1
    assert "|2024-01-01|2023-12-01" in run("watchlists", "--members", members_path)[1]


def test_build_then_update(run, lists, tmp_path):
    initial_path = write_responses_file(tmp_path / "first.parquet", [100] * 13)
    update_path = write_responses_file(
        tmp_path / "second.parquet", [100] * 12 + [150, 150]
    )

    assert run("build", *lists, "--replies", initial_path)[0] == 0
    _, stdout = run("update", "--replies", update_path)
    assert (stdout.count("added"), stdout.count("restated"), stdout.count("same")) == (
        1,
        1,
        12,
    )


def test_example_config_produces_full_rationale_with_default_rules(run, tmp_path):
    last_values = {
        "JOBLESS_RATE": 120,
        "FREIGHT_VOLUME": 97,
        "PRICE_LEVEL": 105,
        "RISK_SPREAD": 95,
        "ARREARS_90D": 80,
    }
    responses = [
        make_response(1, name, make_monthly_body([100] * 12 + [value]))
        for name, value in last_values.items()
    ]
    pq.write_table(
        make_arrow_table(schemas.PROVIDER_RESPONSES, responses),
        tmp_path / "replies.parquet",
    )
    config_args = (
        "--indicators",
        EXAMPLES / "indicators.csv",
        "--tickers",
        EXAMPLES / "tickers.csv",
    )
    exit_code, stdout = run(
        "build", *config_args, "--replies", tmp_path / "replies.parquet"
    )

    assert exit_code == 0
    assert (
        "-0.60 | Growth: -1.50 | Inflation: -1.00 | Credit: 0.50 | Unemployment: 120.00%"
        in stdout
    )


def test_streaming_job_processes_new_files_on_each_run(spark, run, lists, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    run("load-config", *lists)
    store = Store(spark, str(tmp_path / "store"))

    assert (
        run("stream", "ingest", "--input", landing_dir)[0] == 0
        and read_live_observations(store).isEmpty()
    )
    write_responses_file(landing_dir / "first.parquet", [1, 2, 3])
    assert (
        run("stream", "ingest", "--input", landing_dir)[0] == 0
        and read_live_observations(store).count() == 3
    )


def test_query_writes_result_to_new_directory(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "result"

    assert (
        main(
            [
                "query",
                "series_freshness",
                "--data",
                odd_dir,
                "--as-of",
                "2040-01-01",
                "--output",
                str(output_dir),
            ]
        )
        == 0
    )
    assert min(pq.read_table(output_dir)["age_days"].to_pylist()) > 3000
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["query", "series_gaps", "--data", odd_dir, "--as-of", "2040-01-01"])
