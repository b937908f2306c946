"""Versioned output tables with atomic commits.

Rows are first written to a new part folder. A small numbered manifest in ``_versions`` then lists the
folders that make up the table. Readers use the highest version, so they never see a partial write, and
a job that fails midway leaves the table unchanged. Published files are never overwritten or removed.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.filesystem import Location, OwnedPath
from postlens.sources.formats import PARQUET, FileFormat
from postlens.sources.tables import escape_glob_path

# Parts are compacted once this many of similar size have accumulated.
FOLD_PARTS = 8

_PART_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a step that must be applied exactly once. For numbered steps, such as streaming
    micro-batches, only the highest finished ``number`` is stored."""

    name: str
    number: int = 0


@dataclass(frozen=True)
class Version:
    """A table snapshot: its parts, or their subfolders, oldest first, and the steps finished so far.

    ``notes`` holds metadata about the write that created it, and ``facts`` metadata about its contents.
    """

    number: int = 0
    parts: list[str] = field(default_factory=list)
    finished: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def includes(self, step: IdempotencyKey) -> bool:
        return self.finished.get(step.name, -1) >= step.number

    def followed_by(
        self, parts: list[str], step: IdempotencyKey | None = None
    ) -> "Version":
        return Version(
            self.number + 1,
            parts,
            {**self.finished, step.name: step.number} if step else self.finished,
        )


class VersionedTable:
    """A versioned table in a dedicated folder. If two writers start from the same version, only one can publish."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.file_format = file_format
        self._unpublished: dict[str, OwnedPath] = {}

    def history(self, after: int = 0) -> list[Version]:
        """Return the published versions numbered above ``after``, oldest first."""
        return [
            self._load(number) for number in range(after + 1, self._last_number() + 1)
        ]

    def current(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        number = self._last_number()
        return self._load(number) if number else Version()

    def holds_other_files(self) -> bool:
        """Return whether the path contains anything that this class did not write."""
        return self.folder.is_file() or not all(
            map(_PART_NAME_PATTERN.fullmatch, set(self.folder.names()) - {"_versions"})
        )

    def unused(self, also_current: bool = False) -> list[Location]:
        """Return the folders that the current version does not reference and no running job can still publish.

        With ``also_current``, include those that would be unreferenced after a full rewrite of the table.
        """
        current, candidates = self.current(), []
        referenced = set() if also_current else set(current.parts)
        partly_referenced = set(map(get_part_name, referenced)) - referenced
        for part in filter(
            None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names())
        ):
            if part[0] in partly_referenced:
                candidates += (
                    f"{part[0]}/{name}" for name in (self.folder / part[0]).names()
                )
            elif int(part[1]) <= current.number:
                candidates.append(part[0])
        return [self.folder / name for name in candidates if name not in referenced]

    def split_for_folding(self, version: Version) -> tuple[list[str], list[str]]:
        """Split a version's parts into those to retain and the newest ones that are due for compaction."""
        parts = version.parts
        if len(parts) < FOLD_PARTS:
            return parts, []
        start = find_compaction_start([(self.folder / part).size() for part in parts])
        return parts[:start], parts[start:]

    def draft(
        self,
        df: DataFrame,
        base: Version,
        *partition_by: str,
        step: IdempotencyKey | None = None,
    ) -> Version:
        """Write ``df`` as a new part and return an unpublished successor to ``base`` containing only that part."""
        part = OwnedPath(self.spark, f"{self.folder.path}/v{base.number + 1:06d}-")
        self._unpublished[part.name] = part
        self.file_format.write(df, part.path, *partition_by)
        return base.followed_by([part.name], step)

    def publish(self, version: Version) -> None:
        """Make a draft current. Raises ``FileExistsError`` if another writer has published since its base."""
        self._file(version.number).create(json.dumps(asdict(version)))
        self._take_unpublished(version)

    def publish_or_discard(self, draft: Version) -> bool:
        """Publish a draft and return True, or discard it and return False on a write conflict."""
        try:
            self.publish(draft)
        except FileExistsError:
            self.discard(draft)
            return False
        return True

    def discard(self, draft: Version) -> None:
        """Delete the part that this instance wrote for an abandoned draft.

        That part has the draft's version number. Parts inherited from the base version are kept.
        """
        for part in self._take_unpublished(draft):
            if int(_PART_NAME_PATTERN.fullmatch(part.name)[1]) == draft.number:
                part.remove()

    def replace(self, df: DataFrame, step: IdempotencyKey | None = None) -> None:
        """Overwrite the table with ``df``, retrying the write if a concurrent writer publishes first."""
        while not self.publish_or_discard(self.draft(df, self.current(), step=step)):
            continue

    def append(self, df: DataFrame, step: IdempotencyKey | None = None) -> DataFrame:
        """Append ``df`` to the table and read the written rows back. Safe under concurrent appends."""
        draft = self.draft(df, self.current())
        while True:
            base = self.current()
            with suppress(FileExistsError):
                self.publish(base.followed_by(base.parts + draft.parts, step))
                break
        self._fold()
        return self.read(draft)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the current one, in a single scan."""
        paths = [
            escape_glob_path(f"{self.folder.path}/{part}")
            for part in (version or self.current()).parts
        ]
        if paths:
            return self.file_format.reader(self.spark).load(
                paths, schema=self.schema, recursiveFileLookup=True
            )
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")
        # limit(0) tells the optimizer that the table is empty, so Spark launches no tasks for it.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def read_parts(self, version: Version | None = None) -> list[DataFrame]:
        """Return one DataFrame per part of a version, or a single empty one if nothing is published yet."""
        version = version or self.current()
        return [self.read(Version(parts=[part])) for part in version.parts] or [
            self.read(version)
        ]

    def _fold(self) -> None:
        """Compact accumulated parts into one. On a write conflict, compaction is left to the other writer."""
        base = self.current()
        retained_parts, parts_to_compact = self.split_for_folding(base)
        if parts_to_compact:
            draft = self.draft(self.read(Version(parts=parts_to_compact)), base)
            self.publish_or_discard(replace(draft, parts=retained_parts + draft.parts))

    def _take_unpublished(self, version: Version) -> list[OwnedPath]:
        return list(
            filter(
                None,
                (
                    self._unpublished.pop(part, None)
                    for part in {*map(get_part_name, version.parts)}
                ),
            )
        )

    def _last_number(self) -> int:
        """Find the latest version number. Numbers have no gaps, so binary search avoids listing a long history."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._file(n).exists(),
        )

    def _file(self, number: int) -> Location:
        return self.folder / f"_versions/{number:010d}.json"

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._file(number).read_text()))


def get_part_name(folder: str) -> str:
    """Return the part name for a folder listed in a version, which is either a part or one of its subfolders."""
    return folder.partition("/")[0]


def find_compaction_start(sizes: Sequence[float]) -> int:
    """Given part sizes, oldest first, return the index from which parts are due for compaction.

    A part is compacted only together with at least as much other data. This keeps write amplification
    logarithmic in the table size, and small writes do not cause a large part to be rewritten.
    """
    starts = range(len(sizes) - FOLD_PARTS + 1)
    return next(
        (start for start in starts if 2 * max(sizes[start:]) <= sum(sizes[start:])),
        len(sizes),
    )


def publish_table(
    df: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> VersionedTable:
    """Overwrite the table at ``path`` with ``df``."""
    table = VersionedTable(df.sparkSession, path, df.schema, file_format)
    table.replace(df)
    return table
