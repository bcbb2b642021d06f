"""Sinks: file round trips, and the client-based writers with fake clients.

The fake clients below are made up for the test: each appends what it is sent
to a JSON-lines file of its own, standing in for a key-value store, a search
index and a wide-column table.
"""

from __future__ import annotations

import glob
import json
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from eventide.plans import click_jobs
from eventide.sinks import files, services
from eventide.sources.tables import CLICK_EVENTS, read_table


class _FileClient:
    """Made-up client: records every call as one JSON line in ``folder``."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.fh = open(self.path, "w", encoding="utf-8")

    def hset_many(self, name, mapping):
        for k, v in mapping.items():
            self.fh.write(json.dumps(["hset", name, k, v]) + "\n")

    def bulk_index(self, index, docs):
        for doc_id, doc in docs:
            self.fh.write(json.dumps(["index", index, doc_id, doc]) + "\n")

    def put_many(self, table, cells):
        for cell in cells:
            self.fh.write(json.dumps(["put", table, *cell]) + "\n")

    def close(self):
        self.fh.close()


def _calls(folder: str) -> list[list]:
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out.extend(json.loads(line) for line in fh)
    return out


def test_hash_writer_upserts_last_url(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    payload = click_jobs.last_url_per_user(spark, base)
    folder = str(tmp_path)
    services.write_hash(payload, lambda: _FileClient(folder), "Event", "user_name", "url", batch_size=7)
    store = {}
    for _, name, k, v in _calls(folder):
        assert name == "Event"
        store[k] = v
    assert store == {r.user_name: r.url for r in payload.collect()}


def test_search_writer_sends_each_document_once(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    docs = click_jobs.click_search_documents(spark, base)
    folder = str(tmp_path)
    services.write_documents(docs, lambda: _FileClient(folder), "clicks", batch_size=100)
    sent = Counter((d, doc) for _, idx, d, doc in _calls(folder))
    assert sent == Counter((r.doc_id, r.doc) for r in docs.collect())
    for _, doc in list(sent)[:50]:
        parsed = json.loads(doc)
        assert isinstance(parsed, dict) and len(parsed) == 1


def test_cell_writer_puts_every_cell(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    cells = click_jobs.wide_column_export(spark, base)
    folder = str(tmp_path)
    services.write_cells(cells, lambda: _FileClient(folder), "clicks")
    sent = Counter(tuple(c[2:]) for c in _calls(folder))
    assert sent == Counter(tuple(r) for r in cells.collect())


def test_rolling_text_round_trip(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    rows = click_jobs.rolling_text_export(spark, base)
    out = str(tmp_path / "text")
    files.write_rolling_text(rows, out, max_records_per_file=500)
    back = files.read_rolling_text(spark, out)
    assert Counter(tuple(r) for r in back.collect()) == Counter(
        tuple(r) for r in rows.select("bucket", "line").collect())
    # rolling by record count: no file holds more than 500 lines
    for path in glob.glob(out + "/bucket=*/*.txt"):
        with open(path, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 500


def test_parquet_export_by_date(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    out = str(tmp_path / "pq")
    clicks = read_table(spark, base, "click_events")
    files.write_parquet_by_date(files.with_event_date(clicks), out)
    back = files.read_parquet_by_date(spark, out, CLICK_EVENTS)
    cols = ["seq", "user_name", "url", "ts", "arrival_ts", "event_date"]
    assert Counter(tuple(r) for r in back.select(*cols).collect()) == Counter(
        tuple(r) for r in files.with_event_date(clicks).select(*cols).collect())
    assert any(p.endswith("__HIVE_DEFAULT_PARTITION__") for p in glob.glob(out + "/event_date=*"))


def test_topic_payloads_are_exact(spark, data_root):
    base = os.path.join(data_root, "odd")
    msgs = click_jobs.text_lines_to_topic(spark, base)
    lines = read_table(spark, base, "text_lines")
    assert Counter(r.value for r in msgs.collect()) == Counter(r.value for r in lines.collect())
    relay = click_jobs.topic_relay(spark, base)
    raw = read_table(spark, base, "raw_log_lines").select(F.col("line"))
    assert Counter(r.value for r in relay.collect()) == Counter(r.line for r in raw.collect())
