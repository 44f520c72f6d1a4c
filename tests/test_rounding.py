"""Percentages round halves away from zero, exactly."""

from decimal import ROUND_HALF_UP, Decimal

from breachboard.functions.numeric import rounded_percent


def test_halves_round_away_from_zero(spark):
    pairs = [(23, 160), (-23, 160), (1, 3), (0, 5), (5, 0), (None, 1), (1, None), (10**15 + 1, 2 * 10**15)]
    pairs += [(p, 800) for p in range(-40, 40)]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r[0] for r in df.select(rounded_percent("p", "w")).collect()]
    want = [
        None if None in (p, w) or w == 0
        else float((Decimal(p) * 100 / w).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for p, w in pairs
    ]
    assert got == want and got[:2] == [14.38, -14.38]
