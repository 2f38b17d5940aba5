"""Ratio rounding against exact fractions."""

import random
from fractions import Fraction

from camwatch.functions.numeric import round_ratio_half_away


def test_ratios_round_exactly(spark):
    r = random.Random(6)
    pairs = [(1899999, 1999999), (1999899, 1999999), (150, 3000001), (1, 20000), (-1, 20000), (0, 7), (5, 0)]
    pairs += [(r.randrange(-10**12, 10**12), r.randrange(1, 10**12)) for _ in range(500)]
    found = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio_half_away("n", "d", 4).alias("q"))
    for n, d, q in found.collect():
        if d == 0:
            assert q is None
        else:
            whole = (2 * abs(Fraction(n, d)) * 10**4 + 1) // 2
            assert q == (-whole if n < 0 else whole) / 10**4
