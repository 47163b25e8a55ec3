"""Small test tables covering many edge cases. All data, including the malformed CSV text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

START = datetime(2026, 3, 1, tzinfo=timezone.utc)

NAMES = [
    None,
    "",
    " ",
    "NA",
    "Botany",
    "botany",
    " Botany ",
    "Bo\ttany",
    "Bo tany",
    "Botanz",
    "Botan",
    "Bootany",
    'Logic, "Formal"',
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    "back\\slash\\",
    "Café",
    "Café",
    "CAFÉ",
    "Cafe",
    "\U0001f393",
    "\U0001f393a",
    "ｚ",
    "x" * 600 + "a",
    "x" * 600 + "b",
    "x" * 599 + "a",
]
SEMESTERS = [None, 0, -1, 1, 1, 1, 2, 2, 2, 2]
WEEKS = [None, 0, -2, 13, 14, 65, 129, *[1, 2, 3, 4, 5, 6] * 3]
FLAGS = [None, 2, -1, 1, 1, 1, 0, 0, 0, 0, 0]

VALID_FILES = {
    "students": [
        "student_id,student_name",
        "s1,Ann",
        "s1,Ann",
        '"s2","two\nlines"',
        "s3",
    ],
    "courses": [
        "",
        "course_name,course_id,credits",
        "Botany,c1,5",
        "Botany,c1,05",
        '"Logic, ""F""",01,',
        "NA,1,3",
    ],
    "enrollments": [
        '"enrollment_id",student_id,course_id',
        "e1,s1,c1",
        "e2,s9,01",
        "e2,s1,c1",
        "",
        "e3,s1,1",
    ],
    "attendance": [
        "attendance_id,enrollment_id,week_id,semester_id,is_present",
        "a1,e1,1,1,1",
        "a1,e1,+1,01,1",
        "a2,e1,1,1,0",
        "a3,e2,,null,",
        "a4,e2,0,0,-0",
        "a5,e3,1,1,1",
        "a6,e1 ,1,1,0",
    ],
}
_MARKS = VALID_FILES["attendance"][0]
# Each variant replaces one entity's file in an otherwise valid batch.
VARIANT_FILES = [
    (
        "attendance",
        [
            _MARKS,
            "a1,e1,3.9,1.0,0.0",
            "a1,e1,3.90,1,-0.0",
            "a2,e1,3,1,0.5",
            "a3,e1,-0.5,-1.5,1",
        ],
    ),
    (
        "attendance",
        [
            _MARKS,
            "a1,e1,1,1,False",
            "a1,e1,1,1,false",
            "a2,e1,1,1,TRUE",
            'a3,e1,1,1,"N/A"',
        ],
    ),
    ("attendance", [_MARKS, "a1,e1,1,1,no", "a2,e1,1,1,0", "a3,e1,1,1,false"]),
    ("attendance", [_MARKS, "a1,e1,1,1,0", "a2,e1,1,1,9223372036854775808"]),
    ("attendance", [_MARKS, "a1,e1,1,1,0", "a2,e1,1,1,-9223372036854775808"]),
    (
        "attendance",
        [
            _MARKS,
            "a1,e1,1,1,0",
            "a2,e1,1,1, 1",
            "a3,e1,1,1,1e3",
            "a4,e1,1,1,.5",
            "a5,e1,1,1,١",
        ],
    ),
    ("attendance", [_MARKS, "a1,e1", "a2,e1,,,"]),
    (
        "attendance",
        [
            _MARKS + ",note",
            "a,e1,1,1,1,x",
            "a,e1,1,1,1,y",
            "a,e1,1,1,1",
            "a,e1,1,1,1,NA",
            "b,e1,1,1,0",
        ],
    ),
    (
        "attendance",
        [
            _MARKS + ",week_id,",
            "a1,e1,1,1,1,W9,true",
            "a1,e1,1,1,1,W9,True",
            "a2,e1,1,1,0,W9",
        ],
    ),
    ("attendance", [_MARKS, "a1,e1,W4,1,1", "a2,e1,1,1.,1", 'a3,e1,"1\n",1,1']),
    ("attendance", [_MARKS, ",e1,W4,1,1"]),
    ("attendance", [_MARKS, "a1,e1,1,1,1,", "a2,e1,1,1,0"]),
    ("attendance", ["attendance_id,enrollment_id,week_id,semester_id", "a1,e1,x,1"]),
    (
        "students",
        ["student_id,student_name,course_id,week_id", 's1,5" tall,c1,W1', "s2,back\\"],
    ),
    (
        "students",
        [
            "student_id,student_name",
            's1,"cut, ',
            's2,"a"b',
            "s3,bare\nbreak",
            "s4,bare\rreturn",
            '"",""""',
        ],
    ),
    ("students", ['"student_id,student_name', "s1,Ann"]),
    ("students", ["", ""]),
    ("students", ["student_id,student_name", " ", ","]),
    ("courses", ["course_id,course_name"]),
    ("courses", ['"course_id']),
    ("courses", ["COURSE_ID, course_name", "c1,Botany"]),
    ("enrollments", ["enrollment_id,course_id", "NULL,c1"]),
]
EDGE_CASE_PATHS = [
    "students_.csv",
    "courses_20260230_120000.csv",
    "/attendance_20260301_235960.csv",
    "/students_00000101_000000.csv",
    "/x/students.csv",
    "/x/Students_1.csv",
    "/x/students_1.CSV",
    "/x/students_1.csv.tmp",
    "/x/old_students_1.csv",
    "/students_dir/notes.csv",
    "/y/students_1.csv/inner.txt",
    "/y/courses_20240229_000000.csv",
    "/y/courses_x_20260301_120000.csv",
    "/y/courses_20260301_240000.csv",
    "/y/sub/attendance_\U0001f393.csv",
]


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, including nulls, duplicate rows, duplicate keys and boundary values."""
    rng = random.Random(seed)
    current, other = _batch(rng), _batch(rng)
    prior = {
        f"prior_{name}": rows[len(rows) // 4 :] + other[name][: len(rows) // 4]
        for name, rows in current.items()
    }
    snapshots = [
        (*row, START + timedelta(days=day))
        for day in (9, 0, 4, 2, 7)
        for row in current["enrollments"]
        if rng.random() < 0.6
    ]
    return {
        **current,
        **prior,
        "enrollment_snapshots": snapshots,
        **_generate_drop_folders(rng),
    }


def _batch(rng: random.Random) -> dict[str, list[tuple]]:
    def random_key(prefix: str, count: int) -> str:
        return f"{prefix}{rng.randrange(count)}"

    def random_fk(prefix: str, count: int) -> str | None:
        key = random_key(prefix, count)
        return rng.choice([None, "", key.lower(), key + " ", f"{prefix}0", *[key] * 15])

    def generate_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rng.sample(rows + rng.choices(rows, k=count // 5), count + count // 5)

    def generate_attendance_row() -> tuple:
        return (
            random_key("A", 900),
            random_fk("E", 45),
            rng.choice(SEMESTERS),
            rng.choice(WEEKS),
            rng.choice(FLAGS),
        )

    near_duplicates = [("A1", "E0", 1, 1, flag) for flag in (1, 2, None)] + [
        ("A2", "E0", blank, blank, 0) for blank in (0, None)
    ]
    # A guest enrollment with 12 records per week. Median attendance is 33.33%, exactly 25 points above week 8.
    present_by_week = {
        1: 12,
        2: 9,
        3: 0,
        4: 0,
        5: 0,
        6: 4,
        7: 4,
        8: 1,
        9: 2,
        10: 7,
        11: 5,
        63: 0,
        64: 0,
        66: 8,
        67: 6,
    }
    guest_rows = [
        (f"G{week}-{n}", "EG", 1, week, int(n < present))
        for week, present in present_by_week.items()
        for n in range(12)
    ]
    return {
        "students": generate_rows(40, lambda: (random_key("S", 30), rng.choice(NAMES))),
        "courses": [
            *generate_rows(30, lambda: (random_key("C", 18), rng.choice(NAMES))),
            ("CG", "Open Lecture"),
        ],
        "enrollments": [
            *generate_rows(
                70,
                lambda: (random_key("E", 50), random_fk("S", 35), random_fk("C", 20)),
            ),
            ("EG", "SG", "CG"),
        ],
        "attendance": generate_rows(1000, generate_attendance_row)
        + near_duplicates
        + guest_rows,
    }


def _generate_drop_folders(rng: random.Random) -> dict[str, list[tuple]]:
    files: dict[str, tuple[datetime, list[str]]] = {}
    for site, (entity, variant) in enumerate(
        [("students", VALID_FILES["students"]), *VARIANT_FILES]
    ):
        for name, records in {**VALID_FILES, entity: variant}.items():
            files[f"/sites/{site}/{name}_20260301_080000.csv"] = (START, records)
    history_paths = []
    for file_index in range(160):
        entity = rng.choice(list(VALID_FILES))
        valid = VALID_FILES[entity]
        variant = rng.choice(
            [records for name, records in VARIANT_FILES if name == entity]
        )
        records = rng.choice(
            [
                [],
                variant,
                valid,
                valid,
                valid,
                ["", *valid],
                [*valid[:-2], valid[-1], valid[-2]],
            ]
        )
        mtime = START + timedelta(
            minutes=30 * rng.randrange(16), microseconds=rng.choice([0, 0, 1])
        )
        history_paths.append(f"/busy/{rng.randrange(7)}/{entity}_{file_index}.csv")
        files[history_paths[-1]] = (mtime, records)
    files.update({path: (START, VALID_FILES["students"]) for path in EDGE_CASE_PATHS})

    records = []
    for path, (_, texts) in [
        *files.items(),
        ("/unlisted/courses_1.csv", (START, VALID_FILES["courses"])),
    ]:
        start, step = rng.choice([(1, 1), (0, 1), (-7, 5_000), (10**12, 3)])
        records += [
            (path, start + step * index, text) for index, text in enumerate(texts)
        ]
    listing = [
        (path, mtime, sum(len(text) + 1 for text in texts))
        for path, (mtime, texts) in files.items()
    ]
    processed_paths = [
        *rng.choices(history_paths, k=40),
        "/gone/students_1.csv",
        "/x/students.csv",
        "/x",
    ]
    return {
        "drop_files": [*listing, ("/unread/courses_1.csv", START, 10)],
        "drop_records": rng.sample(records, len(records)),
        "processed_files": [(path,) for path in processed_paths],
    }
