"""Streams replayed in several files and micro-batches, with a restart and a replayed batch,
must end where the batch restatement ends."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from surveyspark.plans import intake
from surveyspark.sources.tables import read_table
from surveyspark.streaming.band_counts import current_counts, run_band_counts_stream
from surveyspark.streaming.intake import posted_responses_stream, run_intake_stream

from .oracle import compare


def _split_responses(root: str, folder: str, parts: int) -> list[str]:
    """Write the responses, in response_id order, as ``parts`` files with rising times."""
    data = pq.read_table(os.path.join(root, "responses.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[("response_id", "ascending")]))
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _hide_last_commit(checkpoint: str) -> None:
    """Forget the last committed micro-batch, as if the query died before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.rename(os.path.join(commits, str(last)), os.path.join(commits, f".replayed-{last}"))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.rename(crc, os.path.join(commits, f".replayed-{last}.crc"))


@pytest.mark.parametrize("state", ["store", "keyed"])
def test_intake_stream_survives_restart_and_replay(spark, data_dir, scratch, state):
    root = os.path.join(data_dir, "odd")
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    staged = _split_responses(root, scratch, 6)
    campaigns = read_table(spark, root, "campaigns")
    checkpoint = os.path.join(out, "checkpoint")
    for first, last in ((0, 3), (3, 6)):
        for path in staged[first:last]:
            os.link(path, os.path.join(source, os.path.basename(path)))
        stream = posted_responses_stream(spark, source, files_per_trigger=1)
        run_intake_stream(stream, campaigns, out, checkpoint, state=state).awaitTermination()
    _hide_last_commit(checkpoint)
    stream = posted_responses_stream(spark, source, files_per_trigger=1)
    run_intake_stream(stream, campaigns, out, checkpoint, state=state).awaitTermination()
    store = intake.read_store(spark, os.path.join(out, "store")).select(
        "tenant_id", "response_id", "campaign_id", "contact_id", "score", "band", "created_at")
    assert store.count() == store.select("tenant_id", "response_id").distinct().count()
    problems = compare(store, root, intake.RESPONSE_INTAKE_STREAM_SQL)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("state", ["store", "keyed"])
def test_band_counts_stream_is_independent_of_batches_and_restarts(spark, data_dir, scratch, state):
    root = os.path.join(data_dir, "odd")
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(source)
    staged = _split_responses(root, scratch, 5)
    checkpoint = os.path.join(out, "checkpoint")
    for first, last in ((0, 2), (2, 5)):
        for path in staged[first:last]:
            os.link(path, os.path.join(source, os.path.basename(path)))
        stream = posted_responses_stream(spark, source, files_per_trigger=2)
        run_band_counts_stream(stream, out, checkpoint, state=state).awaitTermination()
    _hide_last_commit(checkpoint)
    stream = posted_responses_stream(spark, source, files_per_trigger=2)
    run_band_counts_stream(stream, out, checkpoint, state=state).awaitTermination()
    problems = compare(current_counts(spark, out), root, intake.BAND_COUNTS_STREAM_SQL)
    assert not problems, "\n".join(problems)


def test_batch_intake_rerun_with_its_store_changes_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    first = intake.response_intake_batch(spark, root, work_dir=scratch, batch_id=1)
    before = sorted(tuple(r) for r in first.collect())
    stored = intake.read_store(spark, os.path.join(scratch, "store")).count()
    second = intake.response_intake_batch(spark, root, work_dir=scratch, batch_id=2)
    assert sorted(tuple(r) for r in second.collect()) == before
    assert intake.read_store(spark, os.path.join(scratch, "store")).count() == stored
    problems = compare(first, root, intake.RESPONSE_INTAKE_BATCH_SQL)
    assert not problems, "\n".join(problems)
