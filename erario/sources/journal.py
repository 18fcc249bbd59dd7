"""A journal of numbered JSON entries in a folder. The latest entry records a job's current state."""

from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from erario.sources.storage import Storage, join_path


class JournalEntry(NamedTuple):
    """A single journal entry. Number 0 with empty content represents an empty journal."""

    number: int
    content: dict[str, Any]


class Journal:
    """An append-only journal. Writes are atomic, so an interrupted job never leaves a partial entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._storage = Storage(spark)
        self._folder = folder
        self._known_count: int | None = None

    def _path(self, number: int) -> str:
        return join_path(self._folder, f"{number:010d}.json")

    def note_count(self) -> int:
        """Return the latest entry number. The first call lists the folder; later calls only check for newer entries."""
        if self._known_count is None:
            self._known_count = sum(
                name.endswith(".json") for name in self._storage.children(self._folder)
            )
        while self._storage.exists(self._path(self._known_count + 1)):
            self._known_count += 1
        return self._known_count

    def latest(self) -> JournalEntry:
        """Return the latest entry."""
        number = self.note_count()
        return JournalEntry(
            number, self._storage.read_json(self._path(number)) if number else {}
        )

    def add(self, previous: JournalEntry, content: dict[str, Any]) -> JournalEntry:
        """Append the entry after ``previous``. Fails if a concurrent job has already written it."""
        self._storage.create_json(self._path(previous.number + 1), content)
        return JournalEntry(previous.number + 1, content)
