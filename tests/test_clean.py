import math

import pytest

from featurecast.functions.sql import double, string
from featurecast.operators import clean
from featurecast.runtime.frames import create_local_df
from tests.builders import INF, NAN
from tests.support import column, make_double_df


def make_string_df(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x string")


def test_sql_literals_round_trip(spark):
    strings = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "\\u0041",
        "50%_",
        "⚽",
        "",
    ]
    doubles = [0.1, -0.03, 5e-324, 1.7976931348623157e308, INF, -INF, None]
    row = (
        spark.range(1).selectExpr(*map(string, strings), *map(double, doubles)).first()
    )
    assert list(row) == strings + doubles


def test_normalize_columns_trims_lowercases_and_replaces_spaces(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF(" Yellow Cards\t", "A  B", "Fee (%).")
    )
    assert clean.normalize_columns(df).columns == ["yellow_cards", "a__b", "fee_(%)."]


def test_normalize_columns_rejects_name_collisions(spark):
    df = spark.range(1).selectExpr("1", "2").toDF("Red Cards", "red_cards")
    with pytest.raises(ValueError, match="red_cards"):
        clean.normalize_columns(df)


def test_coerce_numeric_parses_numeric_strings(spark):
    expected = {
        " 12 ": 12,
        "8e5": 800_000,
        "014.": 14,
        ".5": 0.5,
        "+1.40E+06": 1_400_000,
        "\t-Infinity\n": -INF,
        "+iNf": INF,
        "1e999": INF,
        "\v7\f": 7,
    }
    assert column(
        clean.coerce_numeric(make_string_df(spark, expected), ["x"]), "x"
    ) == [*expected.values()]


def test_coerce_numeric_returns_null_for_invalid_strings(spark):
    invalid = [
        "1,200",
        "12d",
        "2f",
        "1_000",
        "0x1A",
        "0x1p3",
        "NAN",
        "-",
        ".",
        "1e",
        "",
        " ",
        None,
    ]
    invalid += ["١٢", "\u00a012", "1 2", "infinit", "--1", "12\x00"]
    assert set(
        column(clean.coerce_numeric(make_string_df(spark, invalid), ["x"]), "x")
    ) == {None}


def test_coerce_numeric_casts_to_double_and_replaces_nan_with_null(spark):
    df = create_local_df(spark, [(1, NAN), (None, INF)], "a int, b double")
    coerced_df = clean.coerce_numeric(df, ["a", "b"])
    assert coerced_df.dtypes == [("a", "double"), ("b", "double")]
    assert coerced_df.collect() == [(1, None), (None, INF)]


@pytest.mark.parametrize(
    "step", [clean.coerce_numeric, clean.trim_strings, clean.null_markers]
)
def test_missing_columns_are_skipped(spark, step):
    assert step(make_string_df(spark, [" NA "]), ["absent"]).collect() == [(" NA ",)]


def test_trim_strings_removes_only_leading_and_trailing_unicode_whitespace(spark):
    values = ["\u00a0\t a  B\u3000\r\n", "\u2003\u0085", "\u200bx", "à", None]
    trimmed = column(clean.trim_strings(make_string_df(spark, values), ["x"]), "x")
    assert trimmed == ["a  B", "", "\u200bx", "à", None]


def test_null_markers_require_exact_match(spark):
    result = clean.null_markers(
        make_string_df(spark, ["NA", "", "#N/A N/A", " NA", "na", "NONE"]), ["x"]
    )
    assert column(result, "x") == [None, None, None, " NA", "na", "NONE"]


def test_numeric_cleaning_handles_null_nan_zero_and_infinity(spark):
    df = make_double_df(spark, [None, NAN, 0, -2, INF, -INF])
    assert column(clean.fill_constant(df, {"x": 7}), "x") == [7, 7, 0, -2, INF, -INF]
    assert column(clean.null_sentinel(df, ["x"]), "x") == [
        None,
        None,
        None,
        -2,
        INF,
        -INF,
    ]
    assert column(clean.replace_non_finite(df, ["x"]), "x") == [0, 0, 0, -2, 0, 0]
    assert column(clean.clip_floor(df, "x", 1), "x") == [None, None, 1, 1, INF, 1]


def test_add_optional_flag_truncates_toward_zero(spark):
    max_in_range = math.nextafter(2.0**63, 0)
    df = make_double_df(
        spark, [1.9, -0.5, -1.5, None, NAN, INF, 2.0**63, max_in_range, -(2.0**63)]
    )
    flags = column(clean.add_optional_flag(df, "x", "flag"), "flag")
    assert flags == [1, 0, -1, 0, 0, 0, 0, int(max_in_range), -(2**63)]
    assert set(
        column(clean.add_optional_flag(df, "absent", "flag", default=3), "flag")
    ) == {3}


def test_select_features_deduplicates_columns_and_rejects_missing_ones(spark):
    df = spark.range(1).selectExpr("id", "1 AS a", "2 AS `b.c`", "3 AS d")
    assert clean.select_features(df, "id", [["b.c", "a"], ["a"]]).columns == [
        "id",
        "b.c",
        "a",
    ]
    with pytest.raises(ValueError, match="y, z"):
        clean.select_features(df, "id", [["a", "y"], ["z"]])
