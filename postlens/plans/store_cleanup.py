"""Compact a store down to its current contents.

The library never deletes data written by an earlier run. It rewrites the store so that the current version
no longer references the old part folders, and lists them for the user to delete.
"""

from dataclasses import dataclass

from postlens.sources.keyed import KeyedTable
from postlens.sources.stores import MasterStore


@dataclass(frozen=True)
class CleanupResult:
    """A store's size on disk before and after cleanup, plus the ``removable`` folders and their total size."""

    bytes_before: int
    bytes_after: int
    reclaimable_bytes: int
    removable: list[str]


def clean_store(
    store: KeyedTable | MasterStore, list_only: bool = False
) -> CleanupResult:
    """Compact the store if it has superseded entries, and list the unreferenced folders.

    Readers see the same data before, during and after compaction. Disk usage is higher until the listed
    folders are deleted. ``list_only`` is a dry run: it writes nothing and returns the same list as a real run.
    In that case, some listed folders are still in use unless ``store.is_compact()``.
    """
    versions = store.versions
    if not versions.folder.exists():
        return CleanupResult(0, 0, 0, [])
    bytes_before = versions.folder.size()
    if not list_only:
        store.compact()
    unused_folders = versions.unused(also_current=list_only and not store.is_compact())
    reclaimable_bytes = sum(folder.size() for folder in unused_folders)
    return CleanupResult(
        bytes_before,
        versions.folder.size(),
        reclaimable_bytes,
        [folder.path for folder in unused_folders],
    )
