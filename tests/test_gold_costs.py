"""Tests for the shuffle and write costs of a Gold refresh."""

from tallylake import schemas
from tallylake.gold.refresh import Gold
from tallylake.operators.skew import MIN_SPLIT_ROWS_CONF
from tallylake.profiles.accounts import account_profiles
from tallylake.session import overriding
from tallylake.silver.store import Silver
from tests.builders import DAY, change, make_df, transaction
from tests.comparison import assert_same_rows
from tests.test_costs import counting


def test_dates_are_not_reaggregated_when_only_account_mean_changes(spark, tmp_path):
    rows = [
        transaction(n, n // 300 * DAY, account_id=f"a{n % 300}") for n in range(3000)
    ]
    silver = Silver(spark, str(tmp_path / "silver")).build(make_df(spark, rows))
    gold = Gold(spark, str(tmp_path / "gold"), names=["daily_summary"])
    gold.catch_up(silver.table)
    new_change = change(1, transaction("new", 10 * DAY, 99, account_id="a0"))
    silver.apply_changes(make_df(spark, [new_change], schemas.SILVER_CHANGE))
    with counting(spark, tmp_path / "log") as metrics:
        assert gold.catch_up(silver.table) == 3001
    assert metrics["shuffled"] + metrics["written"] < len(rows) / 5
    daily_rows = gold.tables["daily_summary"].read().orderBy("event_date").collect()
    assert [row.tx_count for row in daily_rows] == [300] * 10 + [1]


def test_refreshing_all_dates_shuffles_aggregates_once(spark, tmp_path):
    rows = [
        transaction(n, n // 600 * DAY, account_id=f"a{n % 600}") for n in range(6000)
    ]
    silver = Silver(spark, str(tmp_path / "silver")).build(make_df(spark, rows))
    gold, rebuilt = (Gold(spark, str(tmp_path / name)) for name in ("gold", "rebuilt"))
    gold.catch_up(silver.table)
    changes = [change(n, str(n % 10 * 600 + n)) for n in range(300)]
    silver.apply_changes(make_df(spark, changes, schemas.SILVER_CHANGE))
    with counting(spark, tmp_path / "log") as metrics:
        gold.catch_up(silver.table)
    assert metrics["shuffled"] < 3 * len(rows)
    assert metrics["written"] < 2.4 * len(rows)
    rebuilt.rebuild(silver.read())
    for name, table in gold.tables.items():
        assert_same_rows(table.read().collect(), rebuilt.tables[name].read().collect())


def test_profiles_shuffle_once_and_match_skew_split_results(spark, tmp_path):
    def make_row(n):
        fields = {
            "account_id": [None, "A", "B", f"a{n % 400}"][n % 4],
            "merchant": f"m{n % 701}" if n % 11 else None,
            "device_id": [None, "", f"d{n}"][n % 3],
            "category": ["food", "Food", "bills", "água", None, "health", "z"][n % 7],
        }
        return transaction(n, n, 1 + n % 997, **fields) | (
            {} if n % 13 else {"amount": None}
        )

    df = make_df(spark, map(make_row, range(2000)))
    with counting(spark, tmp_path / "log") as metrics:
        unsplit_profiles = account_profiles(df).collect()
    assert metrics["shuffled"] < 2100
    with overriding(spark, {MIN_SPLIT_ROWS_CONF: "8"}):
        assert set(account_profiles(df).collect()) == set(unsplit_profiles)
    assert {row.top_category for row in unsplit_profiles if row.account_id == "a7"} == {
        "Food"
    }
