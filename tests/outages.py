"""Fault injection helpers that simulate a storage outage after each successful write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame

from leadspring.sources import claims
from leadspring.sources.folders import Folder


class OutageSimulator:
    def __init__(self) -> None:
        self._is_down: dict[str, bool] = {}
        self.stops: dict[str, int] = {}

    def restart_until_done(
        self, job: Callable[[], DataFrame], output: str
    ) -> DataFrame:
        """Retry ``job`` after each outage. Jobs with other output paths may run concurrently."""
        for attempt in count():
            self.stops[output], self._is_down[output] = attempt, False
            try:
                return job()
            except Exception:
                if not self._is_down[output]:
                    raise
            finally:
                del self._is_down[output]

    def guard(self, publish: Callable[[], bool], target: Folder) -> bool:
        output = next(
            (path for path in list(self._is_down) if target.path.startswith(path)), None
        )
        if output is None:
            return publish()
        if not self._is_down[output]:
            published = publish()
            # Every retry reacquires the batch lease, so failing on that write would loop forever.
            if not published or "/holders/" in target.path:
                return published
        self._is_down[output] = True
        raise OSError("the storage is down")


@contextmanager
def failing_storage() -> Iterator[OutageSimulator]:
    simulator = OutageSimulator()
    original_publish = Folder.publish

    def publish(target: Folder, staging: Folder) -> bool:
        return simulator.guard(lambda: original_publish(target, staging), target)

    # Shorten the lease: a failed attempt cannot release it, so each retry waits for it to expire.
    short_lease = patch.object(claims, "LEASE", timedelta(seconds=2))
    with patch.object(Folder, "publish", publish), short_lease:
        yield simulator
