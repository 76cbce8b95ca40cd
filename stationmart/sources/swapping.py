"""Replace output folders without Spark's overwrite mode, which unconditionally deletes the target before writing.

New output is fully staged in `<root>/_incoming` before being renamed into place, so a failed write leaves the
previous output readable. Replaced output is archived in `<root>/_replaced` for manual rollback or cleanup.
Output written by the current run is deleted instead of archived; otherwise a streaming job would leave a copy
of its tables behind for every micro-batch.
"""

import uuid
from datetime import datetime, timezone

from stationmart.sources.folders import Folder

_THIS_RUN = uuid.uuid4().hex
# Maps the path of each folder written and committed by this run to its modification time.
_own_output: dict[str, int] = {}


def new_staging_folder(root: Folder, label: str) -> Folder:
    """Return a unique staging path."""
    return root / "_incoming" / f"{label}.{_unique_timestamp_id()}.{_THIS_RUN}"


def list_completed_staging_folders(root: Folder, label: str) -> list[Folder]:
    """List completed staging writes with this label that may not be fully committed, oldest first."""
    staging_root = root / "_incoming"
    candidates = (
        staging_root / name
        for name in staging_root.names()
        if name.startswith(f"{label}.")
    )
    return [folder for folder in candidates if (folder / "_SUCCESS").exists()]


def clean_up_staging_folder(staging_folder: Folder) -> None:
    """Delete a staging folder if this run created it. Call after its partitions have been committed."""
    if _THIS_RUN in staging_folder.path:
        staging_folder.remove()


def swap_in(staging_folder: Folder, root: Folder, name: str) -> None:
    """Replace `<root>/<name>` with a staged table or partition."""
    retire_folder(root, name)
    target = root / name
    staging_folder.move_to(target)
    if _THIS_RUN in staging_folder.path:
        _own_output[target.path] = target.modified_at()


def retire_folder(root: Folder, name: str) -> None:
    """Archive `<root>/<name>` if it exists, or delete it if it is unmodified output of this run."""
    folder = root / name
    if not folder.exists():
        return
    if _own_output.pop(folder.path, None) == folder.modified_at():
        folder.remove()
    else:
        folder.move_to(root / "_replaced" / _unique_timestamp_id() / name)


def _unique_timestamp_id() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
