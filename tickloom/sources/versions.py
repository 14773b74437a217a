"""The table commit log. Each numbered version is a small JSON manifest of the table's data directories."""

import json
import uuid
from calendar import monthrange
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from tickloom.functions.clock import DAY_MS, EARLIEST_MS, LATEST_MS
from tickloom.sources.files import Location

# Spark's name for the null partition, used here for times outside the years 1 to 9999.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer commits first. None of the failed write is visible."""


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files with rows up to table ``version``, optionally limited to one ``month``.

    Large months are further partitioned by ``day``, in UTC days since the Unix epoch.
    """

    folder: str
    month: str | None = None
    version: int | None = None
    size_bytes: int | None = None
    compacted: bool = False
    day: int | None = None

    @property
    def bounds(self) -> tuple[int, int]:
        """Time bounds of the rows in epoch milliseconds. Month bounds are padded to cover any time zone."""
        if self.day is not None:
            return self.day * DAY_MS, (self.day + 1) * DAY_MS
        if self.month in (None, DEFAULT_PARTITION):
            return EARLIEST_MS, LATEST_MS + 1
        month = date.fromisoformat(self.month)
        first_day = (month - date(1970, 1, 1)).days
        days_in_month = monthrange(month.year, month.month)[1]
        return (first_day - 1) * DAY_MS, (first_day + days_in_month + 1) * DAY_MS


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. ``marks`` holds writer progress metadata, committed atomically with the data."""

    version: int = 0
    parts: tuple[Part, ...] = ()
    marks: Mapping[str, object] = field(default_factory=dict)

    def parts_after(self, version: int) -> list[Part]:
        return [part for part in self.parts if part.version > version]

    def holds_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self.marks.get("batch", -1)


class VersionLog:
    """A commit log with one subdirectory per version, each committed by a single rename."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._known = 0

    def _location(self, version: int) -> Location:
        return self._folder / f"{version:012d}"

    def latest(self) -> Snapshot:
        """Return the latest snapshot. The directory is listed once; later calls only probe for the next version."""
        version = self._known
        if not self._location(version).exists():
            version = int(self._folder.last_name("[0-9]*") or 0)
        while self._location(version + 1).exists():
            version += 1
        self._known = version
        if version == 0:
            return Snapshot()
        manifest = json.loads((self._location(version) / "table.json").read_bytes())
        return Snapshot(
            version,
            tuple(Part(**part) for part in manifest["parts"]),
            manifest["marks"],
        )

    def add(self, snapshot: Snapshot) -> None:
        """Commit a snapshot, or raise ``WriteConflictError`` if its version already exists."""
        staging_dir = self._folder / f"_draft-{uuid.uuid4().hex}"
        (staging_dir / "table.json").create(json.dumps(asdict(snapshot)).encode())
        try:
            staging_dir.move_to(self._location(snapshot.version))
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self._folder.path} already has a version {snapshot.version}"
            ) from error

    def outdated(self) -> list[str]:
        return [self._folder.resolve(name) for name in self._folder.names()[:-1]]
