"""Shared fixtures for the corpus operator tests."""

import pytest

from carrel.llm import frames


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with it set to 0 to exercise the shuffle join path."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
