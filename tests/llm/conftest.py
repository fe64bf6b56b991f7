import pytest

from tillwise.llm import (
    components,
    decontamination,
    exact_dedup,
    frames,
    mixing,
    simhash_dedup,
)


@pytest.fixture(params=["small", "large"])
def either_route(request, monkeypatch) -> None:
    """Run a test with the default thresholds, then again forcing the large-table code paths."""
    if request.param == "large":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(exact_dedup, "MAX_NAMED_FILES", 0)
        monkeypatch.setattr(simhash_dedup, "TILE_SIDE", 5)
        monkeypatch.setattr(simhash_dedup, "ROWS_PER_GROUP", 500)
        monkeypatch.setattr(mixing, "MIN_STRETCHES", 2)
