import pytest

from meterwise.plans import lineage
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repeated_hashes(spark, request, which):
    """Copies are identical rows, so any representative row is the answer."""
    base = request.getfixturevalue(which)
    assert_same(lineage.repeated_ingest_hashes(spark, base), base, lineage.REPEATED_INGEST_HASHES_SQL)
