"""End-to-end tests for loading a single drop folder. The malformed files are synthetic test data."""

from __future__ import annotations
from pathlib import Path

import pytest

from rollbook.entities import ENTITIES
from rollbook.plans.load import MissingSnapshot, import_ledger, run_load
from rollbook.sinks.warehouse import Warehouse
from tests.drop_folder import BATCH, DropFolder

MARKS_HEADER = "attendance_id,enrollment_id,week_id,semester_id,is_present"

DIRTY_BATCH = {
    "students": 'student_id,student_name\ns1,"Student\nOne"\ns1,"Student\nOne"\ns2,\n',
    "courses": 'course_id,course_name\nc1,Botany\nc2,Botany\nc3,NA\nc4,"Logic, ""Formal"""\nc5,Optics\n',
    "enrollments": "enrollment_id,student_id,course_id\n"
    "e1,s1,c1\ne2,s2,c2\ne3,s1,c3\ne4,s9,c4\ne5,s1,c9\ne6,s1,c5\ne6,s2,c1\n",
    "attendance": "\n".join(
        [
            MARKS_HEADER,
            # Identical rows are deduplicated, and courses with the same name are aggregated together.
            *("a01,e1,2,1,1", "a01,e1,2,1,1", "a02,e1,2,1,0", "a03,e2,2,1,0"),
            # A null flag counts as present, and week 10 sorts after week 3.
            *("a04,e1,10,1,", "a05,e1,10,1,0"),
            # Null week and semester IDs are grouped with explicit zeros.
            *("a06,e1,,,1", "a07,e1,0,0,0"),
            # Flags 1 and 2 yield distinct records, week 3.9 truncates to 3, and unknown students are allowed.
            *("a09,e4,3.9,1,1", "a09,e4,3.9,1,2", "a10,e4,3,1,0"),
            # Null course name, unmatched course ID, unmatched enrollment ID, null enrollment ID.
            *("a08,e3,2,1,1", "a11,e5,2,1,1", "a12,e9,2,1,1", "a13,,2,1,1"),
            # A duplicate enrollment ID counts toward both of its courses.
            "a14,e6,1,2,1",
        ]
    ),
}


@pytest.fixture
def site(tmp_path) -> DropFolder:
    return DropFolder(tmp_path)


def list_stored_files(site: DropFolder) -> set[Path]:
    return {path for folder in site.paths[1:] for path in Path(folder).rglob("*")}


def test_first_blocking_entity_determines_load_outcome(spark, site, tmp_path):
    students_path, _ = site.deliver(students=BATCH["students"], courses="")
    DropFolder(site.folder, "year=2030").deliver(**BATCH)
    with pytest.raises(MissingSnapshot, match="courses"):
        run_load(spark, *site.paths)
    for entity in ENTITIES:
        raw_df = Warehouse(spark, site.warehouse).read(entity.raw_table)
        assert (raw_df.dtypes, raw_df.count()) == (list(entity.types.items()), 0)

    (tmp_path / "old.csv").write_text(
        f"filename\n/somewhere/else/{Path(students_path).name}\n"
    )
    import_ledger(spark, str(tmp_path / "old.csv"), str(site.folder), site.ledger)
    assert run_load(spark, *site.paths).status == "skipped"


@pytest.mark.parametrize("folder", ["drop", "no_such_folder"])
def test_empty_or_missing_folder_raises_missing_students_snapshot(
    spark, site, tmp_path, folder
):
    with pytest.raises(MissingSnapshot, match="students"):
        run_load(spark, str(tmp_path / folder), *site.paths[1:])
