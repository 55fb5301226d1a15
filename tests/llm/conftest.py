import pytest


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower size thresholds to force the large-corpus code paths: many blocks and shuffle joins."""
    monkeypatch.setattr("rinkcast.llm.linking.BLOCK_MEMBERS", 16)
    for limit in (
        "MAX_BROADCAST_BYTES",
        "MAX_BROADCAST_ROWS",
        "MAX_HOT_GROUPS",
        "HOT_GROUP_ROWS",
    ):
        monkeypatch.setattr(f"rinkcast.llm.frames.{limit}", 2)
