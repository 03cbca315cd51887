import pytest

from meterwise.plans import billing
from tests.oracle import assert_same

CASES = [
    (billing.tenant_usage_totals, billing.TENANT_USAGE_TOTALS_SQL),
    (billing.tenant_usage_breakdown, billing.TENANT_USAGE_BREAKDOWN_SQL),
    (billing.breakdown_all_tenants, billing.BREAKDOWN_ALL_TENANTS_SQL),
    (billing.tenant_endpoint_detail, billing.TENANT_ENDPOINT_DETAIL_SQL),
    (billing.endpoint_detail_all_tenants, billing.ENDPOINT_DETAIL_ALL_TENANTS_SQL),
    (billing.endpoint_status_split, billing.ENDPOINT_STATUS_SPLIT_SQL),
    (billing.tenant_usage_by_user, billing.TENANT_USAGE_BY_USER_SQL),
    (billing.usage_by_user_all_tenants, billing.USAGE_BY_USER_ALL_TENANTS_SQL),
    (billing.top_customers, billing.TOP_CUSTOMERS_SQL),
    (billing.tenant_scoped_facts, billing.TENANT_SCOPED_FACTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
