import pytest

from tests.support import assert_matches_sql
from tradeflow.plans.catalog import PLANS
from tradeflow.plans.sql import build_plan_sql, list_sql_plans


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_output_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(PLANS[name](spark, any_dir), build_plan_sql(name), any_dir)
