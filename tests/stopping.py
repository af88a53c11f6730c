"""Helpers that simulate a job failure just before or after a version commit."""

from crewledger.sources import versions


class Stop(Exception):
    """Raised to simulate a killed job."""


def stop_before_commit(monkeypatch, record: str) -> None:
    """Interrupt a run after it writes a version's data but before it commits the version."""
    original_create_text = versions.create_text

    def fail_before_create(spark, path, text):
        if path.endswith(record):
            raise Stop
        original_create_text(spark, path, text)

    monkeypatch.setattr(versions, "create_text", fail_before_create)


def stop_after_commit(monkeypatch, record: str) -> None:
    """Interrupt a run immediately after it commits a version."""
    original_create_text = versions.create_text

    def fail_after_create(spark, path, text):
        original_create_text(spark, path, text)
        if path.endswith(record):
            raise Stop

    monkeypatch.setattr(versions, "create_text", fail_after_create)
