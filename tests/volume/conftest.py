import pytest


@pytest.fixture
def small_lobbies(monkeypatch):
    """Lower the skew threshold to 30 rows per match so small inputs exercise both code paths."""
    monkeypatch.setattr("fragboard.operators.by_match.PROBE_SHARE", 1.0)
    monkeypatch.setattr("fragboard.operators.skew.ROWS_PER_SHARD", 30)
