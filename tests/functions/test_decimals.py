"""Tests for decimal string parsing, verified against exact fraction arithmetic."""

import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, struct

from stowage.functions import decimals
from tests.support import evaluate, settings

MALFORMED_DECIMALS = [
    "",
    " 1",
    "1 ",
    "1\n",
    "+",
    "-",
    ".5",
    "5.",
    "1e3",
    "1,0",
    "--1",
    "1.2.3",
    "NaN",
    "١",
]


def generate_boundary_samples():
    """Generate strings on both sides of each limit, with and without signs and zero padding."""
    rng = random.Random(7)
    unsigned = [
        "0",
        "0.0",
        "9" * 29 + "." + "9" * 9,
        "9" * 29 + "." + "9" * 10,
        "1" + "0" * 29,
    ]
    for unscaled in (2**255 - 2, 2**255 - 1, 2**255, 2**255 + 1):
        limit = f"{str(unscaled)[:-38]}.{str(unscaled)[-38:]}"
        unsigned += [limit, limit + "000", limit + "01", limit[:-1], limit[:39]]
    for _ in range(400):
        whole, fraction = (
            "".join(rng.choices("0123456789", k=rng.choice(lengths)))
            for lengths in ((1, 5, 29, 30, 38, 39, 40), (1, 9, 10, 38, 39))
        )
        unsigned += [
            whole,
            f"{whole}.{fraction}",
            f"{'0' * 50}{whole}.{fraction}{'0' * 50}",
        ]
    return [
        None,
        *MALFORMED_DECIMALS,
        *(sign + text for text in unsigned for sign in ("", "+", "-")),
    ]


def status(text, is_in_range, scale):
    if text is None:
        return "missing"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return "malformed"
    if not is_in_range(Fraction(text)):
        return "overflow"
    return "ok" if (Fraction(text) * 10**scale).denominator == 1 else "too_fine"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_status_and_conversion(spark, ansi):
    samples = generate_boundary_samples()
    x = col("x")
    status_and_value = struct(decimals.numeric_status(x), decimals.to_numeric(x))
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = evaluate(spark, status_and_value, "STRING", samples)
    for text, actual in zip(samples, results, strict=True):
        expected = status(text, lambda value: abs(value) < 10**29, 9)
        assert actual == (expected, Decimal(text) if expected == "ok" else None), text


def test_wide_decimal_status_and_conversion(spark):
    samples = generate_boundary_samples()
    x = col("x")
    status_and_value = struct(
        decimals.wide_decimal_status(x), decimals.to_wide_decimal(x)
    )
    for text, actual in zip(
        samples, evaluate(spark, status_and_value, "STRING", samples), strict=True
    ):
        expected = status(
            text, lambda value: -(2**255) <= value * 10**38 <= 2**255 - 1, 38
        )
        assert actual == (
            expected,
            f"{Decimal(text):z.38f}" if expected == "ok" else None,
        ), text


def test_wide_decimal_limits_match_signed_256_bit_range():
    assert Fraction(decimals.WIDE_MIN) * 10**38 == -(2**255)
    assert Fraction(decimals.WIDE_MAX) * 10**38 == 2**255 - 1
