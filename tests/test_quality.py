"""Tests for the configurable data quality expectation suite."""

from tallylake.quality.expectations import check_bronze_quality, in_set, unique
from tallylake.schemas import BRONZE
from tallylake.sources.tables import Table
from tests.builders import column_by, make_bronze_row, make_df, record


def test_quality_check_applies_failure_threshold_and_always_writes_report(
    spark, tmp_path
):
    rows = [make_bronze_row(record(f"t{n % 71}")) for n in range(100)]
    bronze_df = make_df(spark, rows, BRONZE)
    report_table = Table(spark, str(tmp_path / "report"))
    suite = [unique("transaction_id"), in_set("category", ["food"])]
    assert check_bronze_quality(bronze_df, report_table, suite, allowed_share=0.29)
    assert not check_bronze_quality(bronze_df, report_table, suite, allowed_share=0.28)
    assert column_by(report_table.read(), "passed", "expectation") == {
        "unique": False,
        "in_set": True,
    }
