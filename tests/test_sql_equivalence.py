"""Check that each query expressible in SQL returns the same rows as its SQL equivalent."""

import pytest
from riskloom.queries import intake
from riskloom.queries.catalog import equivalent_sql
from tests.comparison import assert_matches_sql


def test_quality_checks_match_sql_excluding_check_detail(spark, data_dir):
    checks_df = intake.quality_check_batch(spark, data_dir).drop("check_detail")
    assert_matches_sql(checks_df, equivalent_sql("quality_check_results"), data_dir)


def test_quality_report_matches_sql_excluding_action_text(spark, data_dir):
    report_df = intake.quality_report(spark, data_dir).drop("action_text")
    assert_matches_sql(report_df, equivalent_sql("quality_report_findings"), data_dir)


def test_rejected_records_match_anti_join_with_valid_records(spark, data_dir):
    sql = f"SELECT * FROM raw_records ANTI JOIN ({equivalent_sql('kept_records')}) USING (patient_id)"
    assert_matches_sql(
        intake.rejected_records(spark, data_dir).drop("reason"), sql, data_dir
    )
