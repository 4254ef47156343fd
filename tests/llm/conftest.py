import pytest

from fieldpace.llm import linking
from fieldpace.operators import groups


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose lookup tables are all too large to broadcast."""
    for module in (groups, linking):
        monkeypatch.setattr(module, "is_small", lambda *_: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
