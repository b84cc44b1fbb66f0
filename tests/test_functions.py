from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skylattice.functions import text
from skylattice.functions.dates import hhmm_to_minutes, flight_date, is_valid_hhmm
from tests import brute_force
from tests.compare import collect_rows
from tests.tables import make_book_lines_df, frame


def test_flight_date_matches_reference(spark):
    date_parts = product(
        [None, -1, 0, 1, 1582, 1900, 2000, 2003, 2004, 9999, 2**31 - 1],
        [None, *range(14)],
        [None, -1, 0, 1, 10, 28, 29, 30, 31, 32],
    )
    rows = [dict(zip(("year", "month", "dayofmonth"), values)) for values in date_parts]
    dates_df = frame(spark, rows).select(flight_date())
    assert collect_rows(dates_df) == [(brute_force.real_date(row),) for row in rows]


def test_validates_hhmm_and_converts_to_minutes(spark):
    expected = {0: 0, 59: 59, 100: 60, 2359: 1439, 2400: 1440}
    times_df = frame(
        spark, ({"deptime": hhmm} for hhmm in [*expected, None, -1, 60, 1275, 2401])
    )
    minutes_df = times_df.filter(is_valid_hhmm("deptime")).select(
        "deptime", hhmm_to_minutes("deptime")
    )
    assert dict(collect_rows(minutes_df)) == expected


def test_tokenizes_edge_case_lines(spark):
    expected = {
        "": ("",),
        "   ": (),
        "a b": ("a", "b"),
        "a  b": ("a", "", "b"),
        " a": ("", "a"),
        "a  ": ("a",),
        "a 7 ": ("a", ""),
        "a\tb": ("ab",),
        "¡Molino, MOLINO! molinos": ("molino", "molino", "molinos"),
        "mo-li-no 1605 año an\u0303o": ("molino", "", "año", "ano"),
        "ΟΔΟΣ ΣΟ": ("οδος", "σο"),
    }
    tokens_df = make_book_lines_df(spark, list(expected)).select(
        "line", text.normal_tokens(col("line"))
    )
    assert dict(collect_rows(tokens_df)) == expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("   \t\u00a0aZÑßİΣ\u0301-7½汰𝔞🙂", max_size=10),
        min_size=50,
        max_size=80,
    )
)
def test_text_functions_match_python_reference(spark, lines):
    line_col = col("line")
    text_functions = (
        text.normal_tokens,
        text.number_of_tokens,
        text.words,
        text.is_blank,
    )
    result_df = make_book_lines_df(spark, lines).select(
        "line", *(func(line_col) for func in text_functions)
    )
    for raw_line, tokens, n_tokens, words, is_blank in result_df.collect():
        assert tokens == brute_force.normalize_tokens(raw_line)
        assert n_tokens == len(tokens)
        assert words == [token for token in tokens if token]
        assert is_blank == (not raw_line.strip(" \t"))
