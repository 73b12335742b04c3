"""Crash-safe folder replacement: a failed or interrupted write never loses the existing data.

New data is written to ``_staged`` next to the target. Only after the write completes is the old folder moved to
``_replaced`` and the staged one promoted. The next reader or writer recovers from a crash between the two moves.
The backup is deleted only if the current run wrote all of it; otherwise it is kept for rollback or later expiry.
"""

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from pricemill.sources.files import Location, Summary, save_parquet

T = TypeVar("T")

REPLACED_DIR = "_replaced"
_STAGING_DIR = "_staged"
_WRITERS_DIR = "_writers"
_CREATED, _CHANGED = "created", "changed"

_THIS_RUN = uuid.uuid4().hex


def replace_folder(target: Location, write_fn: Callable[[Location], T]) -> T:
    """Call ``write_fn`` on a staging folder, swap that folder in for ``target`` and return the call's result."""
    recover_interrupted_replacements(target.parent)
    staging_dir = (target.parent / _STAGING_DIR).new_child(f"{target.name}@")
    backup_dir = target.parent / REPLACED_DIR
    try:
        result = write_fn(staging_dir)
    except Exception:
        staging_dir.discard()
        raise
    sign(staging_dir, _CREATED)
    owned_by_current_run = _is_owned_by_current_run(target)
    if target.exists():
        target.move_to(backup_dir / staging_dir.name)
    _promote_staged(staging_dir, target)
    if owned_by_current_run:
        backup_dir.own_child(staging_dir.name).discard()
    return result


def replace_parquet(target: Location, rows: DataFrame) -> Summary:
    """Safely overwrite a Parquet folder with ``rows``."""
    return replace_folder(
        target, lambda staging_dir: save_parquet(rows, staging_dir.uri)
    )


def recover_interrupted_replacements(parent: Location) -> None:
    """Complete any replacements in ``parent`` that were interrupted after the old folder was moved to backup."""
    for name in (parent / _STAGING_DIR).child_names():
        if (parent / REPLACED_DIR / name).exists():
            _promote_staged(
                parent / _STAGING_DIR / name, parent / name.rpartition("@")[0]
            )


def _promote_staged(staging_dir: Location, target: Location) -> None:
    """Move the staging folder to ``target``, unless a concurrent reader has already done so during recovery."""
    try:
        staging_dir.move_to(target)
    except Exception:
        if staging_dir.exists() or not target.exists():
            raise


def sign(folder: Location, action: str = _CHANGED) -> None:
    """Record that the current run wrote to ``folder``, so that no other run assumes exclusive ownership of it."""
    writer_marker = folder / _WRITERS_DIR / f"{action}-{_THIS_RUN}"
    if not writer_marker.exists():
        writer_marker.write_text()


def _is_owned_by_current_run(folder: Location) -> bool:
    """Return whether the current run created ``folder`` and is its only writer."""
    writer_markers = set((folder / _WRITERS_DIR).child_names())
    return writer_markers - {f"{_CHANGED}-{_THIS_RUN}"} == {f"{_CREATED}-{_THIS_RUN}"}
