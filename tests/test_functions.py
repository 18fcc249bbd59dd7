"""Tests for the column expressions, using hand-picked and randomized inputs."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct, transform

from erario.functions import accounts, delimited, labels, money, numbers, text
from tests.support import plain_ingest


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each input value or tuple of values."""

    def evaluate_expression(expression, values, *data_types):
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(data_types or ["string"])
        )
        df = spark.createDataFrame(
            [value if isinstance(value, tuple) else (value,) for value in values],
            schema,
        )
        return [
            result
            for (result,) in df.select(expression(*map(col, df.columns))).collect()
        ]

    return evaluate_expression


def generate_random_texts(tokens, count=3000, longest=7):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_strip_removes_exactly_unicode_whitespace(evaluate):
    padded = [f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0x3100)]
    assert evaluate(text.strip, padded) == [
        value.strip(plain_ingest.WHITESPACE_CHARS) for value in padded
    ]
    assert evaluate(
        lambda value: value.rlike(rf"\A{text.SPACE_PATTERN}"), padded
    ) == evaluate(text.is_padded, padded)


def test_normalize_name_ignores_case_accents_and_spacing(evaluate):
    names = [" SÃO\xa0\t João ", "São joão", "Øre", "", None]
    assert evaluate(text.normalize_name, names) == [
        "sao joao",
        "sao joao",
        "øre",
        "",
        None,
    ]


def test_account_levels_and_codes(evaluate):
    expected = {
        "10 - Saúde": ("funcao", "10", None),
        "\t10\xa0-Saúde ": ("funcao", "10", None),
        "04.122-Administração Geral": ("subfuncao", "04", "122"),
        " Despesas Exceto Intraorçamentárias\n": ("agregado", None, None),
        "FU10 - Demais Subfunções": ("agregado_subfuncao", "10", None),
        "FU - 10 Demais Subfunções": ("agregado_subfuncao", None, None),
    }
    unrecognized_labels = [
        "1 - X",
        "100 - X",
        "10.30 - X",
        "FU10 - X",
        "despesas intraorçamentárias",
        "x\n10 - X",
        "",
        None,
    ]
    expected |= dict.fromkeys(unrecognized_labels, ("outro", None, None))

    def parse_account(account):
        extractors = (
            accounts.account_kind,
            accounts.function_code,
            accounts.subfunction_code,
        )
        return struct(*(extract(account) for extract in extractors))

    assert (
        dict(zip(expected, map(tuple, evaluate(parse_account, expected)))) == expected
    )


def test_account_kind_matches_reference_on_random_labels(evaluate):
    keywords = ["FU", "Demais Subfunções", "Despesas Intraorçamentárias"]
    values = generate_random_texts(["10", "3", ".301", "-", " ", "\x85", *keywords])
    assert evaluate(accounts.account_kind, values) == list(
        map(plain_ingest.kind, values)
    )


def test_parse_amount_converts_valid_values_and_returns_null_for_invalid(evaluate):
    expected = {
        "1.234,56": "1234.56",
        " -7,5\xa0": "-7.50",
        "12.5": "125.00",
        "1,005": "1.01",
        "-1,005": "-1.01",
    }
    assert evaluate(numbers.parse_amount, expected) == list(
        map(Decimal, expected.values())
    )
    invalid_values = [
        "abc",
        "12abc",
        "",
        "1e3",
        ",5",
        "5,",
        "1,2,3",
        "1 000",
        "NaN",
        "9999999999999999,995",
        "9" * 60,
        None,
    ]
    assert evaluate(numbers.parse_amount, invalid_values) == [None] * len(
        invalid_values
    )


def test_number_parsing_matches_reference_on_random_values(evaluate):
    values = generate_random_texts(
        ["0", "5", "49", "999999999", ".", ",", "-", "+", " ", "\n"]
    )
    assert evaluate(numbers.parse_amount, values) == [
        plain_ingest.number(value, True) for value in values
    ]
    assert evaluate(numbers.parse_integer, values) == [
        plain_ingest.number(value, False) for value in values
    ]


def test_field_splitting_matches_reference_on_random_lines(evaluate):
    lines = generate_random_texts(
        ['"', '"', ";", "a", "é", " ", "\r", "\x85"], longest=9
    ) + ['"' + 'a""' * 50_000 + '"']
    actual = evaluate(
        lambda line: transform(delimited.split_fields(line), delimited.unquote), lines
    )
    assert actual == list(map(plain_ingest.fields, lines))


@pytest.mark.parametrize(("places", "factor"), [(1, 100), (2, 1)])
def test_ratios_round_half_up_exactly_near_ties(evaluate, places, factor):
    rng, scale = random.Random(2), factor * 10**places
    pairs_in_cents = []
    for _ in range(2000):
        unit = rng.randint(1, 10 ** rng.randint(1, 19))
        tie_numerator = unit * (2 * rng.randint(-2000, 2000) + 1)
        pairs_in_cents.append(
            (
                tie_numerator + rng.choice([-1, 0, 1, 12345]),
                rng.choice([-1, 1]) * unit * 2 * scale,
            )
        )

    def compute_expected_ratio(numerator, denominator):
        scaled_ratio = Fraction(numerator * scale, denominator)
        return (
            math.copysign(math.floor(abs(scaled_ratio) + Fraction(1, 2)), scaled_ratio)
            / 10**places
        )

    amounts = [
        tuple(Decimal(value).scaleb(-2) for value in pair) for pair in pairs_in_cents
    ]
    actual = evaluate(
        lambda a, b: money.rounded_ratio(a, b, places, factor),
        amounts,
        *["decimal(28,2)"] * 2,
    )
    assert actual == [compute_expected_ratio(*pair) for pair in pairs_in_cents]


def test_undefined_ratios_are_null_and_negative_zero_is_normalized(evaluate):
    pairs = [
        (Decimal(1), Decimal(0)),
        (None, Decimal(1)),
        (Decimal(1), None),
        (Decimal("-0.01"), Decimal(1000)),
    ]
    rates = evaluate(money.rounded_percentage, pairs, "decimal(28,2)", "decimal(28,2)")
    assert list(map(str, rates)) == ["None", "None", "None", "0.0"]


def test_mean_percentages_avoid_double_rounding_near_ties(spark):
    rng = random.Random(2)
    large_denominator = 10**15 + 37
    groups_in_cents = [
        [(90_050_000_181, 100_000_000_201)],
        [(1, 1000), (6, 1000)],
        [(641, 1000), (646, 1000), (5, 0), (None, 1)],
        [(1, 3000), (2, 3000)],
        *(
            [
                (1, large_denominator + offset),
                (large_denominator - 1, large_denominator),
                (515, 10_000),
            ]
            for offset in (-1, 0, 1)
        ),
        *(
            [
                (rng.randint(-9, 99), rng.choice([3, 16, -48, 80]))
                for _ in range(1 + n % 4)
            ]
            for n in range(500)
        ),
    ]
    groups_in_cents += [
        [(numerator and -numerator, denominator) for numerator, denominator in group]
        for group in groups_in_cents
    ]

    def compute_expected_mean(group):
        rates = [
            Fraction(1000 * numerator, denominator)
            for numerator, denominator in group
            if numerator is not None and denominator
        ]
        return (
            math.copysign(
                math.floor(abs(sum(rates)) / len(rates) + Fraction(1, 2)), sum(rates)
            )
            / 10
        )

    rows = [
        (group_id, *pair)
        for group_id, group in enumerate(groups_in_cents)
        for pair in group
    ] + [(-1, 1, 0)]
    cents_df = spark.createDataFrame(rows, "id int, part long, whole long")
    amounts_df = cents_df.withColumns(
        {
            name: money.cast_to_sum_type(money.multiply_exact(col(name), 0.01))
            for name in ("part", "whole")
        }
    )
    means_df = money.mean_percentages(amounts_df, ["id"], "part", "whole", "mean")
    assert dict(means_df.collect()) == {-1: None} | dict(
        enumerate(map(compute_expected_mean, groups_in_cents))
    )


def test_chart_labels(evaluate):
    names = [
        "Prefeitura Municipal de Natal - RN",
        "Prefeitura Municipal do Rio - RJ",
        "Prefeitura da Serra",
        None,
    ]
    assert evaluate(labels.short_name, names) == [
        "Natal - RN",
        "Rio - RJ",
        "Prefeitura da Serra",
        None,
    ]
    assert evaluate(lambda name: labels.is_focus(name, "Rio"), names) == [
        False,
        True,
        False,
        False,
    ]
    assert evaluate(labels.format_percent, [91.0, 12345678.9, None], "double") == [
        "91.0%",
        "12345678.9%",
        None,
    ]
    amounts = evaluate(
        labels.format_currency, [2480.5, 1314.67, 1.5, -0.3, None], "double"
    )
    assert amounts == ["R$ 2,480", "R$ 1,315", "R$ 2", "R$ 0", None]
