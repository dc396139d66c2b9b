"""The streaming upsert gives the batch result when it stops between its two outputs."""

from __future__ import annotations

import os
import uuid

import pytest

from pitchline.plans import match_queries as mq
from pitchline.sources.readers import read_dataset
from pitchline.streaming import match_streams as ms


def test_stop_between_matches_and_team_records(spark, small_dir, scratch, monkeypatch):
    root = os.path.join(scratch, uuid.uuid4().hex)
    matches = read_dataset(spark, small_dir, "matches")
    matches.repartitionByRange(3, "key_id").write.parquet(f"{root}/arrivals")
    folders = (f"{root}/arrivals", f"{root}/conformed", f"{root}/teams", f"{root}/progress")
    write = ms.write_team_changes

    def stop_at_second(session, conformed_dir, team_dir, epoch, schema):
        if epoch == 1:
            raise RuntimeError("stopped for the test")
        write(session, conformed_dir, team_dir, epoch, schema)

    monkeypatch.setattr(ms, "write_team_changes", stop_at_second)
    with pytest.raises(Exception, match="stopped for the test"):
        ms.upsert_match_stream(spark, *folders).awaitTermination()
    monkeypatch.setattr(ms, "write_team_changes", write)
    ms.upsert_match_stream(spark, *folders).awaitTermination()

    want = mq.team_performance(spark, small_dir)
    got = ms.team_records(spark, folders[2]).select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert ms.current_matches(spark, folders[1]).count() == mq.silver(spark, small_dir).count()


def test_a_batch_needs_nothing_that_earlier_ones_wrote(spark, small_dir, scratch):
    """The folders of earlier batches are out of reach; the changed counts still add up."""
    root = os.path.join(scratch, uuid.uuid4().hex)
    matches = read_dataset(spark, small_dir, "matches")
    for wave, rows in enumerate((matches.filter("key_id <= 60"), matches.filter("key_id > 60"))):
        rows.write.mode("append").parquet(f"{root}/arrivals")
        ms.upsert_match_stream(
            spark, f"{root}/arrivals", f"{root}/conformed-{wave}", f"{root}/teams", f"{root}/progress"
        ).awaitTermination()
    want = mq.team_performance(spark, small_dir)
    got = ms.team_records(spark, f"{root}/teams").select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
