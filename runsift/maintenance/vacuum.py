"""Find and remove orphaned files left by deletes, rewrites and aborted writes."""

from __future__ import annotations

from typing import NamedTuple

from runsift.sources.filesystem import FileSystem
from runsift.sources.table import Table


class VacuumResult(NamedTuple):
    """Unused folders that were removed, and those skipped because another application wrote them."""

    removed: list[str]
    left: list[str]


def find_unused_folders(table: Table) -> list[str]:
    """List data folders not referenced by the current version of ``table`` or its nested tables.

    The folders are listed from storage, so the result includes uncommitted writes, even those still
    in progress. Only act on it while no writer is active.
    """
    fs = FileSystem(table.spark, table.path)
    data_dir = f"{table.path}/data"
    writes = fs.names(data_dir)
    live_folders = set(table.version().folders)
    live_writes = {folder.partition("/")[0] for folder in live_folders}
    unused = [
        write
        for write in writes
        if write.startswith("write=") and write not in live_writes
    ]
    if table.day_column:
        for write in live_writes:
            partitions = [
                f"{write}/{name}"
                for name in fs.names(f"{data_dir}/{write}")
                if "=" in name
            ]
            unused += [
                partition for partition in partitions if partition not in live_folders
            ]
    unused_paths = table.locate(sorted(unused))
    for name in sorted(fs.names(table.path)):
        if fs.exists(f"{table.path}/{name}/versions"):
            unused_paths += find_unused_folders(
                Table(table.spark, f"{table.path}/{name}")
            )
    return unused_paths


def vacuum(table: Table) -> VacuumResult:
    """Remove the folders from :func:`find_unused_folders` that this application wrote.

    Call it at the end of a job, once no writer is active and no reader needs an older version.
    Folders written by other jobs are only reported; pass those paths to the storage system's own
    cleanup. It is safe to interrupt, since no table references any of the folders.
    """
    fs = FileSystem(table.spark, table.path)
    result = VacuumResult([], [])
    for folder in find_unused_folders(table):
        (result.removed if fs.remove_if_own(folder) else result.left).append(folder)
    return result
