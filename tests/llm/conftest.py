import pytest

from cadenza.llm.common import Scratch


@pytest.fixture()
def scratch(spark):
    made = Scratch(spark, "test")
    yield made
    made.clear()
