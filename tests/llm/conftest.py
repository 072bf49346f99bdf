from types import FunctionType

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle

# Hypothesis shares the machine with Spark, so timing checks are unreliable. Fixed seeds make failures reproducible.
settings.register_profile(
    "corpus",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")


@pytest.fixture(autouse=True)
def tasks_bring_all_their_code(monkeypatch):
    """Fail if a pickled task would need to import roadlake, which may not be installed on executors."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler, value):
        if isinstance(value, FunctionType | type) and (
            value.__module__ or ""
        ).startswith("roadlake"):
            assert value.__module__.startswith(
                ("roadlake.llm", "roadlake.operators.components")
            ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
