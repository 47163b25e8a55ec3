"""Tests for multi-site loads and backfills."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from rollbook.entities import ENTITY_NAMES
from rollbook.plans.backfill import plan_batches
from tests.awkward import START
from tests.support import collect_rows


def simulate_batches(files: list[tuple], folder: str) -> list[tuple]:
    processed_paths, batches = set(), []
    site_files = [
        (time, path)
        for path, time, size in files
        if size and path.startswith(f"{folder}/")
    ]
    for arrival_time in sorted({time for time, _ in site_files}):
        files_by_entity = [
            [
                file
                for file in site_files
                if file[0] <= arrival_time and f"/{name}_" in file[1]
            ]
            for name in ENTITY_NAMES
        ]
        if all(files_by_entity) and processed_paths.isdisjoint(
            latest_paths := [max(candidates)[1] for candidates in files_by_entity]
        ):
            processed_paths.update(latest_paths)
            batches.append((folder, len(batches) + 1, arrival_time, *latest_paths))
    return batches


@pytest.mark.parametrize("run_length", [5, 512])
def test_planned_batches_match_sequential_replay_of_file_arrivals(table, run_length):
    rng = random.Random(1)
    folders = ["/huge"] * 20 + ["/small", "/other"]
    files = [
        (
            f"{rng.choice(folders)}/{rng.choice(ENTITY_NAMES)}_{index}.csv",
            START + timedelta(minutes=rng.randrange(300)),
            rng.choice([0, 9, 9, 9]),
        )
        for index in range(600)
    ]
    expected = [
        batch
        for folder in sorted(set(folders))
        for batch in simulate_batches(files, folder)
    ]
    assert len(expected) > 30
    assert (
        sorted(collect_rows(plan_batches(table("drop_files", files), run_length)))
        == expected
    )
