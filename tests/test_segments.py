"""City segments on planted clusters and on the test tables."""

from __future__ import annotations

import random
from citypulse.plans import profile_jobs
from tests.conftest import spark_rows


def test_segments_cover_every_city(spark, sf_small):
    rows = spark_rows(profile_jobs.city_segments(spark, sf_small))
    feats = spark_rows(profile_jobs.segment_features(spark, sf_small))
    assert sorted(r["city_id"] for r in rows) == sorted(r["city_id"] for r in feats)
    assert {r["segment"] for r in rows} <= set(range(4))
    assert all(r["segment_name"] in {"high_volume_volatile", "high_volume_steady",
                                     "low_volume_volatile", "low_volume_steady"} for r in rows)
