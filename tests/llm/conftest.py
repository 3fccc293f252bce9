import pytest
from hypothesis import HealthCheck, settings

from farehouse.llm import arrays

# Disable timing checks: a JVM on the same machine makes per-example timings unreliable.
settings.register_profile(
    "spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("spark")


@pytest.fixture(autouse=True)
def small_slices(request, monkeypatch):
    """Reduce the slice size so that even small synthetic corpora span many slices."""
    if "folder" not in request.fixturenames:
        monkeypatch.setattr(arrays, "SLICE_BYTES", 600)
