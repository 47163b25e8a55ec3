"""An on-disk drop folder and its output locations, for testing the load jobs."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

BATCH = {
    "students": "student_id,student_name\ns1,Ann\n",
    "courses": "course_id,course_name\nc1,Botany\n",
    "enrollments": "enrollment_id,student_id,course_id\ne1,s1,c1\n",
    "attendance": "attendance_id,enrollment_id,week_id,semester_id,is_present\na1,e1,2,1,1\na2,e1,2,1,0\n",
}
RENAMED_BATCH = {**BATCH, "courses": "course_id,course_name\nc1,Optics\n"}

_clock = count(1_700_000_000)


class DropFolder:
    def __init__(self, root: Path, name: str = "drop") -> None:
        self.folder = root / name
        self.folder.mkdir(parents=True)
        self.warehouse, self.exports, self.ledger = (
            str(root / name) for name in ("warehouse", "exports", "ledger")
        )
        self.paths = (str(self.folder), self.warehouse, self.exports, self.ledger)

    def deliver(self, **contents: str | bytes) -> list[str]:
        """Write one file per entity with increasing modification times, and return their URIs in listing format."""
        paths = []
        for entity, content in contents.items():
            mtime = next(_clock)
            # Newer files sort first by name, so only the modification time identifies the latest file.
            path = self.folder / f"{entity}_{2_000_000_000 - mtime}.csv"
            temp_path = path.with_suffix(".part")
            temp_path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
            os.utime(temp_path, (mtime, mtime))
            paths.append(f"file:{temp_path.rename(path)}")
        return paths

    def exported(self) -> list[list[str]]:
        """Return the data lines of each export, oldest first. Handles single files and folders of part files."""
        exports = [
            sorted(path.glob("*.csv")) or [path]
            for path in sorted(Path(self.exports).glob("report_*"))
        ]
        return [
            [line for part in parts for line in part.read_text().splitlines()[1:]]
            for parts in exports
        ]
