"""Tests for the place tables with sums large enough to lose floating-point precision."""

import random

from blotter.plans.places.checks import NATIONWIDE, place_subtotal_check
from tests.support import collect_rows, write_tables


def test_large_sums_match_subtotals(spark, tmp_path):
    rng = random.Random(8)
    values = [rng.randrange(10**14) for _ in range(3000)]
    states = [(f"State {index}", value) for index, value in enumerate(values)]
    subtotals = [(NATIONWIDE, sum(values[start::100])) for start in range(100)]
    rows = [
        {"states_uts": name, "atm_theft_value": value}
        for name, value in states + subtotals
    ]

    checks_df = place_subtotal_check(
        spark, write_tables(tmp_path, place_crimes_2014=rows)
    )
    total = float(sum(values))
    assert total > 2**53
    assert collect_rows(checks_df.dropna()) == [
        (2014, "atm_theft_value", total, total, True)
    ]
