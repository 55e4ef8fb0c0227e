"""Tests for row-level functions and basic operators, using cases small enough to verify by hand."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelrank.functions import dates, draws
from panelrank.functions.labels import GRADED, ORDINAL, STRICT
from panelrank.functions.numeric import arg_max, clip, relative_change, unsigned_bits
from panelrank.functions.sql import literal
from panelrank.operators import cleaning, imputation, scaling, timeseries
from panelrank.operators.correlation import correlation_matrix, screen_features
from panelrank.operators.encoding import one_hot
from panelrank.operators.reshape import pack_arrays, unpack_arrays
from panelrank.sources.tables import create_local_dataframe
from tests.support import assert_rows, to_pandas, to_sorted_records


def test_literals_round_trip(spark):
    values = [
        0.1 + 0.2,
        -1e-300,
        -5,
        2**60,
        "it's a \\ back",
        True,
        date(2014, 3, 9),
        datetime(2014, 3, 9, 2, 30),
        None,
    ]
    assert to_sorted_records(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]


def test_labels(spark):
    flags = create_local_dataframe(
        spark, [(0, 0), (0, 1), (1, 0), (1, 1)], "click_bool int, booking_bool int"
    )
    labels = flags.selectExpr("*", GRADED.of(), ORDINAL.of(), STRICT.of())
    assert [row[2:] for row in to_sorted_records(labels)] == [
        (0, 0, 0),
        (5, 2, 0),
        (1, 1, 1),
        (5, 2, 5),
    ]


def test_numeric_functions_preserve_nulls_and_handle_zero(spark):
    expressions = [
        clip("NULL", 1, 2),
        clip("7", upper=2),
        relative_change("3", "0"),
        arg_max({5: "2", 1: "2", 0: "NULL"}),
    ]
    expressions += [
        unsigned_bits("0", "255"),
        unsigned_bits("0", "256"),
        unsigned_bits("-1", "3"),
    ]
    assert to_sorted_records(spark.range(1).selectExpr(*expressions)) == [
        (None, 2.0, 0.0, 1, 8, 16, 64)
    ]


def test_weekday_counts_match_brute_force(spark):
    stays = [
        (date(2013, 1, 1) + timedelta(days=offset), n)
        for offset in range(7)
        for n in range(-1, 17)
    ]
    counts_df = create_local_dataframe(spark, stays, "first date, n int").selectExpr(
        "*", dates.weekday_counts("first", "n")
    )
    for start_date, n, counts in to_sorted_records(counts_df):
        weekdays = [
            (start_date + timedelta(days=offset)).weekday() for offset in range(n)
        ]
        assert counts == [weekdays.count(day) for day in range(7)]


@pytest.mark.parametrize(
    "bound, count, n_selections", [(4, 3, 24), (3, 8, 6), (6, 2, 30), (0, 2, 1)]
)
def test_sample_distinct_ints_is_uniform_over_permutations(
    spark, bound, count, n_selections
):
    samples_df = spark.range(12_000).selectExpr(
        draws.sample_distinct_ints(str(bound), count, ["id"], "test")
    )
    frequencies = Counter(
        tuple(selection) for (selection,) in to_sorted_records(samples_df)
    )
    assert all(len(set(selection)) == min(bound, count) for selection in frequencies)
    assert len(frequencies) == n_selections
    expected = 12_000 / n_selections
    assert all(
        abs(frequency - expected) < 4.5 * expected**0.5
        for frequency in frequencies.values()
    )


def test_splits_and_folds_are_independent(spark):
    split = draws.split_name(["id"], {"test": 0.15, "validation": 0.25})
    fold = draws.assign_fold(["id"], 4)
    counts = Counter(to_sorted_records(spark.range(20_000).selectExpr(split, fold)))
    for (name, _), count in counts.items():
        expected = 5000 * {"test": 0.15, "validation": 0.25, "train": 0.6}[name]
        assert abs(count - expected) < 4 * expected**0.5


def test_negative_values_are_dropped_or_zeroed(spark):
    df = create_local_dataframe(
        spark, [("a", -1.0), ("a", None), ("b", -1.0)], "kind string, x double"
    )
    assert to_sorted_records(cleaning.drop_negative(df, "x", "kind = 'a'")) == [
        ("a", None),
        ("b", -1.0),
    ]
    assert to_sorted_records(
        cleaning.drop_negative(df, "x", "kind = 'a'", zero=True)
    ) == [("a", 0.0), ("a", None), ("b", -1.0)]


def test_first_non_null_values_and_keep_last(spark):
    df = create_local_dataframe(
        spark,
        [(1, 3, None, 9), (1, 1, None, 7), (1, 2, 5, 8)],
        "key int, step int, a int, b int",
    )
    assert to_sorted_records(
        cleaning.first_non_null_values(df, ["key"], "step", ["a", "b"])
    ) == [(1, 5, 7)]
    assert to_sorted_records(cleaning.keep_last(df, ["key"], ["step"])) == [
        (1, 3, None, 9)
    ]


def test_downcast_integers_is_lossless(spark):
    df = create_local_dataframe(
        spark,
        [(127, 128, 0, 2**31), (-128, 0, -32769, -(2**63))],
        "a long, b long, c long, d long",
    )
    downcast_df = cleaning.downcast_integers(df, df.columns)
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
    ]
    assert to_sorted_records(downcast_df) == to_sorted_records(df)


def test_one_hot_and_array_packing(spark):
    encoded = one_hot(
        create_local_dataframe(spark, [("p",), (None,)], "person string"),
        "person",
        {"is_p": "p", "is_q": "q"},
    )
    packed = pack_arrays(encoded, {"flags": ["is_p", "is_q"]})
    assert to_sorted_records(packed) == [("p", [1, 0]), (None, [0, 0])]
    assert to_sorted_records(
        unpack_arrays(packed, {"flags": ["is_p", "is_q"]})
    ) == to_sorted_records(encoded)


def test_forward_fill_respects_limit_and_entity_boundaries(spark):
    rows = [
        ("a", 1, 4.0),
        ("a", 2, None),
        ("a", 5, None),
        ("a", 6, None),
        ("b", 7, None),
    ]
    filled = timeseries.forward_fill(
        create_local_dataframe(spark, rows, "who string, day int, x double"),
        "who",
        "day",
        ["x"],
        limit=2,
    )
    assert [row[2] for row in to_sorted_records(filled)] == [4.0, 4.0, 4.0, None, None]


def test_pair_medians_are_symmetric_and_fallback_counts_both_directions(spark):
    trips = [(4, 55, 10.0), (55, 4, 30.0), (55, 4, None), (4, 4, 1.0), (9, 9, None)]
    df = create_local_dataframe(spark, trips, "a long, b long, distance double")
    medians = imputation.fit_pair_medians(df, "a", "b", "distance")
    assert to_sorted_records(medians) == [
        (4, 4, 1, 1.0),
        (4, 55, 2, 20.0),
        (55, 4, 2, 20.0),
    ]
    filled = imputation.fill_by_key(
        df,
        "distance",
        medians,
        ["a", "b"],
        imputation.median_fill(medians).first().fill,
    )
    assert to_sorted_records(filled) == [
        (4, 4, 1.0),
        (4, 55, 10.0),
        (9, 9, 20.0),
        (55, 4, 20.0),
        (55, 4, 30.0),
    ]


def test_scalers_handle_constant_and_all_null_columns(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(-4.0, 0.1, None), (2.0, 0.1, None), (None, 0.1, None)],
        "x double, same double, none double",
    )
    min_max_scaler = scaling.fit_min_max(df, df.columns, low=-1.0)
    assert_rows(
        min_max_scaler.transform(df), [(-1, -1, None), (1, -1, None), (None, -1, None)]
    )
    assert_rows(
        scaling.fit_standard(df, df.columns).transform(df),
        [(-1, 0, None), (1, 0, None), (None, 0, None)],
    )
    assert_rows(
        scaling.fit_max_abs(df, df.columns).transform(df),
        [(-1, 1, None), (0.5, 1, None), (None, 1, None)],
    )

    min_max_scaler.save(spark, str(tmp_path / "scaler.json"))
    loaded = scaling.Scaler.load(spark, str(tmp_path / "scaler.json"))
    assert_rows(
        loaded.transform(df).selectExpr(loaded.unscaled("x", "x")),
        [(-4,), (2,), (None,)],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": 1e9 + rng.normal(size=300),
            "b": rng.normal(size=300),
            "flag": rng.integers(0, 2, 300),
        }
    )
    pdf["b"] = (pdf.b + pdf.a - 1e9).where(pdf.flag == 1)
    actual = to_pandas(
        correlation_matrix(
            spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(5), list(pdf)
        )
    )
    actual = actual.sort_values(["column_a", "column_b"])
    expected = (pdf - pdf.mean()).corr()
    assert actual.n_rows.tolist() == [pdf.flag.sum(), 300, pdf.flag.sum()]
    np.testing.assert_allclose(
        actual.correlation, [expected.a.b, expected.a.flag, np.nan], rtol=1e-6
    )


def test_screening_breaks_ties_by_name_and_skips_constants(spark):
    df = create_local_dataframe(
        spark,
        [(1, 1, -1, 7, 1), (2, 2, -2, 7, 3), (3, 3, -3, 7, 2)],
        "y int, same int, flipped int, flat int, weak int",
    )
    screened = screen_features(df, ["weak", "same", "flipped", "flat"], "y", k=20)
    assert_rows(
        screened,
        [
            ("flipped", 1, -1, None, 3),
            ("same", 2, 1, None, 3),
            ("weak", 3, 0.5, 1 / 3, 3),
        ],
    )
