"""Test the shuffle volume of the dashboard's exact distinct account counts."""

from tallylake.gold.volume import build_activity_cube
from tests.builders import HOUR, make_df, transaction
from tests.test_costs import counting


def test_activity_cube_aggregates_hours_per_account_before_shuffle(spark, tmp_path):
    rows = [
        transaction(n, n % 168 * HOUR, account_id=f"a{n // 168}")
        for n in range(168 * 200)
    ]
    with counting(spark, tmp_path / "log") as metrics:
        cells = build_activity_cube(make_df(spark, rows)).collect()
    assert [cell.account_count for cell in cells] == [200] * (8 * 25 * 4)
    assert metrics["shuffled"] < len(rows)
