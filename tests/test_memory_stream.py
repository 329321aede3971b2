"""The lesson memory gives the same result however its lessons are cut into batches."""

from __future__ import annotations

import random

import pytest

from citypulse.streaming import memory


@pytest.mark.parametrize("batches", [1, 4])
def test_batches_and_repeats_do_not_change_the_memory(spark, tmp_path, batches):
    rng = random.Random(3)
    rows = [(f"r{k:02d}", rng.randrange(3), f"2024-05-01 00:{k // 2:02d}:00") for k in range(60)]
    for batch in range(batches):
        part = rows[60 * batch // batches:60 * (batch + 1) // batches]
        lessons = spark.createDataFrame(part, "run_id string, city_id long, created_at string")
        for _ in range(2):  # a batch may be repeated after a stop
            memory.process_batch(spark, lessons.withColumn("created_at", lessons.created_at.cast("timestamp")), batch, str(tmp_path))
    got = {r.run_id: r.prior_lessons for r in memory.read_memory(spark, str(tmp_path)).collect()}
    assert got == {run: [r for r, c, _ in rows[:k] if c == city][::-1][:5] for k, (run, city, _) in enumerate(rows)}
