"""Test line numbering and the declared file layouts. The malformed lines are synthetic."""

import gzip
import re
from decimal import Decimal

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tastemine.sources.layouts import MOVIES_DAT, RATINGS_CSV
from tastemine.sources.lines import get_first_line, read_lines
from tests.helpers import assert_rows_equal, write_text

FAST_HYPOTHESIS_SETTINGS = hypothesis_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def test_line_numbers_continue_across_files_and_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = [
        [f"first {n}" for n in range(500)],
        ["", "Ébra", ""],
        [f"packed {n}" for n in range(300)],
    ]
    write_text(tmp_path / "a.txt", files[0])
    write_text(tmp_path / "b.txt", files[1])
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\r\n".join(files[2]).encode()))
    lines = read_lines(spark, str(tmp_path))
    expected_lines = [
        (file_id, line) for file_id, content in enumerate(files, 1) for line in content
    ]
    assert_rows_equal(
        lines, [(line_id, *line) for line_id, line in enumerate(expected_lines, 1)]
    )
    assert get_first_line(lines) == "first 0"


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text(":a1\n", max_size=8).map("7::".__add__), min_size=200, max_size=200
    )
)
def test_free_text_is_split_on_every_delimiter_left_to_right(spark, lines):
    records = MOVIES_DAT.records(spark.createDataFrame(zip(lines), "line string"))
    fields = {line: line.split("::") for line in lines}
    assert_rows_equal(
        records,
        [
            (line, 7, *fields[line][1:])
            for line in lines
            if len(fields[line]) == 3 and fields[line][2]
        ],
    )


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.text("00459.-", max_size=5), min_size=200, max_size=200))
def test_accepts_only_decimal_ratings_in_valid_range(spark, raw_ratings):
    records = RATINGS_CSV.records(
        spark.createDataFrame([(f"1,2,{text}",) for text in raw_ratings], "line string")
    )
    decimals = [
        Decimal(text) for text in raw_ratings if re.fullmatch(r"-?\d+(\.\d+)?", text)
    ]
    assert_rows_equal(
        records.select("rating"),
        [(float(value),) for value in decimals if 0.5 <= value <= 5],
    )
