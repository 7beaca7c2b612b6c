"""Tests for parsing the manually maintained CSV config files. The malformed lines are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from riskvane import schemas
from riskvane.plans.config import load_ticker_config
from riskvane.sources.config_files import TICKER_FORMAT, parse_lines, read_lines
from riskvane.storage.relations import REJECTED_TICKER_LINES
from tests.support import make_df, collect_rows

HEADER = "ticker,asset_name,asset_class,is_active"
FIELD = st.text(alphabet='ab ,"\\\t#é😀', max_size=6)


def make_ticker_lines(spark, *lines):
    rows = [
        ("list.csv", "tickers", line_no, text)
        for line_no, text in enumerate([HEADER, *lines], 1)
    ]
    return make_df(spark, schemas.CONFIG_LINES, rows)


def test_loads_valid_lines_and_quarantines_invalid_lines_with_reason(
    spark, store, caplog
):
    accepted = {
        'A,"Fund, ""B"" class",STOCKS,True': ("A", 'Fund, "B" class', "STOCKS", True),
        ' b ,5" disk,"",FALSE': (" b ", '5" disk', None, False),
        "\ufeffG,x,y,true": ("\ufeffG", "x", "y", True),
        "😀" * 20 + ",,,": ("😀" * 20, None, None, None),
    }
    rejected = {
        'C,"never closed,STOCKS,true': "unclosed quote",
        'C,"closed" early,STOCKS,true': "text after a closing quote",
        'A,"x" ,B,true': "text after a closing quote",
        'C,"ends in ""quotes"",STOCKS,true': "unclosed quote",
        "," * 20_999: "21000 fields, not 4",
        "D,x,y": "3 fields, not 4",
        "D,x,y,true,": "5 fields, not 4",
        "E,x,y,yes": "is_active is not true or false",
        "F" * 21 + ",x,y,true": "ticker is longer than 20 characters",
    }
    loaded_df = load_ticker_config(
        store, make_ticker_lines(spark, *rejected, "", None, *accepted)
    )

    assert "9 lines of the tickers list were rejected" in caplog.text
    assert collect_rows(loaded_df) == sorted(accepted.values())
    assert collect_rows(store.read(REJECTED_TICKER_LINES)) == [
        ("list.csv", line_no, reason, text)
        for line_no, (text, reason) in enumerate(rejected.items(), 2)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(FIELD, FIELD, FIELD, st.booleans()), min_size=60, max_size=80)
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if record[3] else csv.QUOTE_MINIMAL
        ).writerow(record)
    parsed_df = parse_lines(
        make_ticker_lines(spark, *buffer.getvalue().splitlines()), TICKER_FORMAT
    )

    assert collect_rows(parsed_df, "line_no", "reason", *HEADER.split(",")) == [
        (line_no, None, *(field or None for field in record[:3]), record[3])
        for line_no, record in enumerate(records, 2)
    ]


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "word", ' * 100_000
    line = 'A,"{}",,true'.format(name.replace('"', '""'))

    assert collect_rows(
        parse_lines(make_ticker_lines(spark, line), TICKER_FORMAT),
        "reason",
        "asset_name",
    ) == [(None, name)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "one.csv": [HEADER, "", *(f"T{n},x,y,true" for n in range(300))],
        "two.csv": [HEADER, "Z,x,y,"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines), newline="")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    actual = collect_rows(
        read_lines(session, str(tmp_path), TICKER_FORMAT),
        "file_name",
        "line_no",
        "line_text",
    )

    assert [
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in actual
    ] == [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
