"""Indicator tables checked against SQL generated from the data's own values."""

import duckdb
import pytest

from refundguard.plans import training
from refundguard.plans.sql import statement
from tests.compare import assert_same_rows


def _vocabulary_sql(data_dir: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW vendor_accounts AS SELECT * FROM read_parquet('{data_dir}/vendor_accounts.parquet')")
    return con.execute(statement("category_vocabulary") + " ORDER BY field, position").fetchall()


def _indicator_sql(entries):
    cols = []
    for field, _, value, name in entries:
        source = "company_type" if field == "COMPANY_TYPE" else "member_segment_atv"
        quoted = '"' + name.replace('"', '""') + '"'
        if value is None:
            cols.append(f"CAST({source} IS NULL AS INTEGER) AS {quoted}")
        else:
            literal = "'" + value.replace("'", "''") + "'"
            cols.append(f"CAST(coalesce({source} = {literal}, false) AS INTEGER) AS {quoted}")
    return ", ".join(cols)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_hot_matches_generated_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = _vocabulary_sql(data_dir)
    sql = (f"SELECT company_id AS COMPANY_ID, months_age AS MONTHS_AGE, no_of_employees AS NO_OF_EMPLOYEES, "
           f"gpv_2years AS GPV_2YEARS, projects_2years AS PROJECTS_2YEARS, "
           f"payments_not_manual AS PAYMENTS_NOT_MANUAL, {_indicator_sql(entries)} FROM vendor_accounts")
    assert_same_rows(training.one_hot_accounts(spark, data_dir), data_dir, sql)
