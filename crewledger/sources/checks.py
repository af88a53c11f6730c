"""Deferred validation that uses observed metrics from the next action to avoid an extra scan."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if


class DeferredChecks:
    """Validation checks that run only if an existing action observes a suspect row."""

    def __init__(self):
        self._pending: list[tuple[Observation, Callable[[], None]]] = []

    def watch(
        self, df: DataFrame, is_suspect: Column, check: Callable[[], None]
    ) -> DataFrame:
        """Register a check and return the observed ``df``. The next action must read all its rows.

        Args:
            is_suspect: Must be true for at least one row whenever ``check`` would report a problem.
            check: Runs its own scan and raises if the data is invalid.
        """
        observation = Observation()
        self._pending.append((observation, check))
        return df.observe(observation, count_if(is_suspect).alias("doubtful"))

    def settle(self, *, were_read: bool = True) -> None:
        """Run the checks that observed suspect rows, or all checks if the rows were not read."""
        pending, self._pending = self._pending, []
        for observation, check in pending:
            if not were_read or observation.get["doubtful"]:
                check()


@contextmanager
def deferred_checks() -> Iterator[DeferredChecks]:
    """Collect checks and evaluate them when the block exits. Until then, the data is unvalidated.

    If the block raises, all checks run, since a validation error better explains the failure.
    """
    checks = DeferredChecks()
    try:
        yield checks
    except Exception:
        checks.settle(were_read=False)
        raise
    checks.settle()
