"""Test column expressions against hand-computed expected values."""

from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.draws import KeyedRandom
from tests.support import (
    parse_ts,
    make_df,
    compute_scaled_ks_statistic,
    collect_rows,
    settings,
)


def assert_expression_results(spark, schema, expression, cases):
    """Check an expression on rows whose last value is the expected result."""
    results = collect_rows(
        make_df(spark, schema, [case[:-1] for case in cases]).select(expression)
    )
    assert [value for (value,) in results] == [case[-1] for case in cases]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_growth_pct_rounds_half_away_from_zero_and_is_zero_when_undefined(spark, ansi):
    cases = [
        (20_201, 20_000, 1.01),
        (19_799, 20_000, -1.01),
        (11_000, 4_250, 158.82),
        (100, -100, -200.0),
        (5, 0, 0.0),
        (None, 5, 0.0),
        (5, None, 0.0),
        (2**62, -(2**62), -200.0),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark,
            "now long, base long",
            numbers.growth_pct("now", "base", decimals=2),
            cases,
        )


def test_to_cents_avoids_floating_point_error(spark):
    assert_expression_results(
        spark,
        "price double",
        numbers.to_cents("price"),
        [(0.29, 29), (1.15, 115), (-8.2, -820), (None, None)],
    )


def test_clip_preserves_null(spark):
    assert_expression_results(
        spark,
        "age long",
        numbers.clip("age", 18, 90),
        [(-1, 18), (40, 40), (1988, 90), (None, None)],
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/Sao_Paulo"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    duration_cases = [
        (parse_ts("2011-12-29 12:00"), parse_ts("2011-12-31 12:00"), 172_800),
        (parse_ts("2018-11-03 23:00"), parse_ts("2018-11-04 01:00"), 7_200),
        (parse_ts("2021-01-01 00:00:00.5"), parse_ts("2021-01-01"), -1),
        (parse_ts("2021-01-01"), parse_ts("2021-01-01 00:00:01.999999"), 1),
        (None, parse_ts("2021-01-01"), None),
    ]
    month_cases = [
        (parse_ts("2021-03-31 23:59:59.999999"), "2021-03"),
        (parse_ts("0001-01-01"), "0001-01"),
        (None, None),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_expression_results(
            spark,
            "a timestamp_ntz, b timestamp_ntz",
            dates.seconds_between("a", "b"),
            duration_cases,
        )
        assert_expression_results(
            spark, "a timestamp_ntz", dates.format_year_month("a"), month_cases
        )
        assert_expression_results(
            spark,
            "a timestamp_ntz",
            dates.day_of("a"),
            [(parse_ts("2011-12-30 12:00"), date(2011, 12, 30))],
        )


def test_words_splits_on_unicode_whitespace(spark):
    cases = [
        (" a b\tc d\u0085e\n", list("abcde")),
        ("a​b", ["a​b"]),
        (" ", []),
        (None, None),
    ]
    assert_expression_results(spark, "name string", text.words("name"), cases)


def test_build_product_label(spark):
    cases = [
        ("rING", "Home & Garden", "Ring Home"),
        ("éLAN-x", " toys", "Élan-x toys"),
        ("a", " ", None),
    ]
    assert_expression_results(
        spark,
        "word string, category string",
        text.build_product_label("word", "category"),
        cases,
    )


def test_case_conversion_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_expression_results(
            spark, "name string", text.lower("name"), [("ÉMILE", "émile")]
        )
        assert_expression_results(
            spark, "name string", text.upper("name"), [("émile", "ÉMILE")]
        )
    finally:
        locale.setDefault(original_locale)


def test_random_values_match_distributions_and_are_independent(spark):
    rng = KeyedRandom(1, "id")
    columns = {
        "uniform": rng.uniform("a"),
        "other_seed": KeyedRandom(2, "id").uniform("a"),
        "die": rng.integer("b", 1, 6),
        "normal": rng.normal("c", 35, 10),
        "pareto": rng.pareto("d", 1.16),
    }
    samples = spark.range(50_000).withColumns(columns).toArrow().to_pandas()
    assert (
        0 < samples.uniform.min()
        and samples.uniform.max() < 1
        and samples.pareto.min() >= 1
    )
    assert compute_scaled_ks_statistic(samples.uniform) < 2
    assert compute_scaled_ks_statistic(samples.die, lambda x: x / 6) < 2
    assert (
        compute_scaled_ks_statistic(
            samples.normal, np.vectorize(NormalDist(35, 10).cdf)
        )
        < 2
    )
    assert compute_scaled_ks_statistic(samples.pareto, lambda x: 1 - x**-1.16) < 2
    correlations = (
        samples.assign(neighbour=samples.uniform.shift()).rank().corr().to_numpy()
    )
    assert np.abs(correlations - np.eye(len(correlations))).max() < 0.02


@pytest.mark.parametrize(
    ("start", "possible"),
    [
        ("2025-12-31 23:59:58", ["2025-12-31 23:59:58", "2025-12-31 23:59:59"]),
        ("2025-12-31 23:59:58.5", ["2025-12-31 23:59:58.5", "2025-12-31 23:59:59.5"]),
        ("2026-01-01", ["2026-01-01"]),
        ("2027-05-05", ["2027-05-05"]),
    ],
)
def test_time_between_excludes_end_and_returns_start_for_empty_range(
    spark, start, possible
):
    random_ts = KeyedRandom(1, col("id")).time_between(
        "time",
        dates.timestamp_ntz_literal(parse_ts(start)),
        dates.timestamp_ntz_literal(date(2026, 1, 1)),
    )
    assert set(collect_rows(spark.range(100).select(random_ts))) == {
        (parse_ts(timestamp),) for timestamp in possible
    }
