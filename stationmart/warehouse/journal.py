"""A journal of started and completed loads, stored as empty marker files."""

from collections import defaultdict
from collections.abc import Sequence

from stationmart.sources.folders import Folder


class LoadJournal:
    """A snapshot of the load journal, read at construction time.

    For example, attempt 7 creates a `000007.batch.<dt>` marker for each of its batches before writing any data,
    and a single `000007.done.<label>` marker after its last write.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._batches: dict[int, list[str]] = defaultdict(list)
        self._finished: dict[int, str] = {}
        for name in folder.names():
            attempt, marker_type, value = name.split(".", 2)
            if marker_type == "batch":
                self._batches[int(attempt)].append(value)
            elif marker_type == "done":
                self._finished[int(attempt)] = value
        self._attempt = max(self._batches, default=0) + 1

    @property
    def next_load_no(self) -> int:
        """The next load number, starting at 1. A failed attempt's number is not reused, so its output is preserved."""
        return self._attempt

    def has_finished(self, label: str) -> bool:
        return label in self._finished.values()

    def complete_batches(self) -> set[str]:
        """Return the batches whose latest attempt completed."""
        latest_attempts = {
            dt: attempt
            for attempt in sorted(self._batches)
            for dt in self._batches[attempt]
        }
        return {
            dt for dt, attempt in latest_attempts.items() if attempt in self._finished
        }

    def incomplete_batches(self) -> set[str]:
        """Return the batches whose latest attempt failed or is still running."""
        return {
            dt for batch_ids in self._batches.values() for dt in batch_ids
        } - self.complete_batches()

    def unrepaired(self) -> list[tuple[int, str]]:
        """Return (load number, batch id) for each failed attempt with no later successful load of that batch."""
        last_success_by_batch = {
            dt: attempt
            for attempt in sorted(self._finished)
            for dt in self._batches.get(attempt, ())
        }
        started_attempts = (
            (attempt, dt)
            for attempt, batch_ids in self._batches.items()
            for dt in batch_ids
        )
        return [
            (attempt, dt)
            for attempt, dt in started_attempts
            if attempt > last_success_by_batch.get(dt, 0)
        ]

    def begin(self, batch_ids: Sequence[str]) -> None:
        for dt in batch_ids:
            self._folder.mark(f"{self._attempt:06d}.batch.{dt}")

    def finish(self, label: str) -> None:
        self._folder.mark(f"{self._attempt:06d}.done.{label}")
