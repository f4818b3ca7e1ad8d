import pytest

from wardlens.llm import joins


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both join strategies: broadcast (small corpora) and salted (large corpora)."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
