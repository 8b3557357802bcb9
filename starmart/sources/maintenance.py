"""Compaction and unreferenced data detection for a store with daily writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from starmart.sources.files import HadoopFolder
from starmart.sources.layout import Layout, stage_with_layout
from starmart.sources.store import Change, Segment, TableStore

# Folders under SMALL_FOLDER_ROWS rows are compacted once a table has more than MAX_SMALL_FOLDERS of them.
SMALL_FOLDER_ROWS = 10_000_000
MAX_SMALL_FOLDERS = 50


def compact(store: TableStore, name: str, layout: Layout | None = None) -> None:
    """Compact a table fragmented by many appends into one folder of evenly sized files.

    With a ``layout``, the individually sorted appends are rewritten in a global sort order.
    """
    segments = store.state(name).segments
    if len(segments) > 1:
        _compact_segments(store, name, segments, layout)


def compact_small_appends(store: TableStore, name: str) -> None:
    """Compact only small segments, keeping a table with frequent appends fast to open."""
    small_segments = [
        segment
        for segment in store.state(name).segments
        if segment.rows < SMALL_FOLDER_ROWS
    ]
    if len(small_segments) > MAX_SMALL_FOLDERS:
        _compact_segments(store, name, small_segments)


def list_unreferenced_folders(store: TableStore, kept_versions: int = 1) -> list[str]:
    """List the data folders not referenced by any of the last ``kept_versions`` commits.

    These hold superseded versions and uncommitted writes. Deleting them is left to the storage
    owner. Call this only while no job is writing, or its in-progress folders will be listed too.
    """
    if kept_versions < 1:
        raise ValueError("the newest version must be kept")
    referenced = set()
    for version in range(max(store.version - kept_versions, 0), store.version):
        snapshot = store.reopened(version + 1)
        referenced.update(
            folder for name in snapshot for folder in snapshot.folders(name)
        )
    # Tables written in a single pass share a parent folder, so retain the parents too.
    referenced |= {folder.rpartition("/")[0] for folder in referenced}

    table_paths = HadoopFolder(store.spark, f"{store.root}/tables").entries()
    data_folders = [
        folder
        for path in table_paths
        for folder in HadoopFolder(store.spark, path).entries()
    ]
    return sorted(set(data_folders) - referenced)


def _compact_segments(
    store: TableStore,
    name: str,
    segments: Sequence[Segment],
    layout: Layout | None = None,
) -> None:
    state = store.state(name)
    df = store.read_staged(Change(name, state.schema, tuple(segments)))
    if layout is None and "sorted_by" in state.marks:
        layout = Layout((state.marks["sorted_by"],))
    if layout:
        staged = stage_with_layout(store, name, df, layout)
    else:
        staged = store.stage(name, df.hint("rebalance"))
    max_key = max(segment.max_key for segment in segments)
    compacted_segments = [
        replace(segment, max_key=max_key) for segment in staged.segments
    ]
    unchanged_segments = [
        segment for segment in state.segments if segment not in segments
    ]
    store.commit(Change(name, state.schema, (*unchanged_segments, *compacted_segments)))
