"""Streaming jobs: several micro-batches and a restart give the batch result."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from panelscope.plans import panel
from panelscope.streaming import ingest
from tests.conftest import sorted_rows


def drop_files(table_path: str, folder: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Splits a table, in row order, into ``parts`` files and drops the files
    numbered start..stop-1 into ``folder`` one after another."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"drop-{i:03d}.parquet"))
        time.sleep(0.01)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_panel_ingest_stream_in_batches_with_restart(spark, sf0001, scratch):
    drops = os.path.join(scratch, "drops")
    root = os.path.join(scratch, "job")
    raw = os.path.join(sf0001, "country_days.parquet")
    drop_files(raw, drops, parts=4, stop=3)
    ingest.stream_panel_ingest(spark, sf0001, source=drops, max_files=1, root=root)
    # The last drop holds the late second versions of some keys.
    drop_files(raw, drops, parts=4, start=3)
    got = ingest.stream_panel_ingest(spark, sf0001, source=drops, max_files=1, root=root)
    want = panel.keyed(spark, sf0001).panel
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())
    quarantined = ingest.stream_quarantine(spark, root).agg({"copies": "sum"}).first()[0]
    batch_q = panel.ingest_quarantine(spark, sf0001).agg({"copies": "sum"}).first()[0]
    assert quarantined == batch_q
