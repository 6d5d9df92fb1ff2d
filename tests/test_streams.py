"""Streaming jobs: incremental runs over a table split into files, resumed
from their checkpoint, and replayed batches, against DuckDB statements of
the whole table's answer; plus a small made-up feed with redeliveries,
out-of-order versions and broken messages."""

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.plans import feed_jobs as fj
from tally.plans import reporting as r
from tally.sources.tables import FEED_SCHEMA
from tally.streaming import feed_streams as fs
from tally.streaming import history_streams as hs
from tally.streaming import version_history as vh
from conftest import duck, odd_dir, same_bag, sf_dir, sig_rows


def _split(table_path: str, parts: int) -> str:
    """Copy a table into ``parts`` files in its row order (its delivery
    order) and return the folder holding them."""
    table = pq.read_table(table_path)
    folder = tempfile.mkdtemp(prefix="run-split-", dir="/tmp")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _deliver(all_parts: str, live: str, upto: int) -> None:
    """Make the first ``upto`` files of ``all_parts`` visible in ``live``."""
    os.makedirs(live, exist_ok=True)
    for name in sorted(os.listdir(all_parts))[:upto]:
        if not os.path.exists(os.path.join(live, name)):
            shutil.copy(os.path.join(all_parts, name), os.path.join(live, name))


def _incremental(run, table_path: str, parts: int = 6, first: int = 2):
    """Run a streaming job on the first files, then again on all of them
    with the same output folder; returns the second run's result."""
    staged = _split(table_path, parts)
    live = tempfile.mkdtemp(prefix="run-live-", dir="/tmp")
    output = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    _deliver(staged, live, first)
    run(live, output)
    _deliver(staged, live, parts)
    return run(live, output), output, live


def _rows(df):
    return sig_rows([tuple(x) for x in df.collect()])


FEED_CASES = [
    ("upsert", lambda spark: lambda src, out: fs.run_review_feed_upsert(spark, src, out, max_files=1),
     fj.REVIEW_FEED_UPSERT_SQL),
    ("parse", lambda spark: lambda src, out: fs.run_review_feed_parse(spark, src, out, max_files=1),
     fj.REVIEW_FEED_PARSE_SQL),
    ("word_counts", lambda spark: lambda src, out: fs.run_review_feed_word_counts(spark, src, out, max_files=1),
     fj.REVIEW_FEED_WORD_COUNTS_SQL),
    ("history", lambda spark: lambda src, out: vh.run_review_version_history(spark, src, out, max_files=1),
     vh.REVIEW_VERSION_HISTORY_SQL),
    ("arrivals", lambda spark: lambda src, out: fs.run_feed_arrivals_hourly(spark, src, out, max_files=1),
     fj.FEED_ARRIVALS_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", FEED_CASES, ids=[c[0] for c in FEED_CASES])
def test_feed_stream_resumes_to_whole_table_answer(spark, folder, name, job, sql):
    got, _, _ = _incremental(job(spark), os.path.join(folder, "review_feed.parquet"))
    want = sig_rows(duck(folder).execute(sql).fetchall())
    assert same_bag(_rows(got), want)


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_score_stream_resumes_to_whole_table_answer(spark, folder):

    def run(src, out):
        return fs.run_review_feed_score_stream(spark, folder, src, out, max_files=2)
    got, _, _ = _incremental(run, os.path.join(folder, "review_feed.parquet"))
    want = sig_rows(duck(folder).execute(fj.REVIEW_FEED_SCORE_SQL).fetchall())
    assert same_bag(_rows(got), want)


def test_score_stream_keeps_its_model_on_restart(spark):
    def run(src, out):
        fs.run_review_feed_score_stream(spark, sf_dir("0.001"), src, out)
        return sorted(os.listdir(os.path.join(out, "model", "word_counts")))
    output = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    source = os.path.join(sf_dir("0.001"), "review_feed.parquet*")
    assert run(source, output) == run(source, output)


HISTORY_CASES = [
    ("latest", lambda spark: lambda src, out: hs.run_query_history_latest(spark, src, out, max_files=1),
     r.QUERY_HISTORY_LATEST_SQL),
    ("hourly", lambda spark: lambda src, out: hs.run_history_hourly_stream(spark, src, out, max_files=1),
     r.HISTORY_HOURLY_SQL),
]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", HISTORY_CASES, ids=[c[0] for c in HISTORY_CASES])
def test_history_stream_resumes_to_whole_table_answer(spark, folder, name, job, sql):
    got, _, _ = _incremental(job(spark), os.path.join(folder, "query_history.parquet"))
    want = sig_rows(duck(folder).execute(sql).fetchall())
    assert same_bag(_rows(got), want)


def test_replayed_batches_change_nothing(spark):
    folder = sf_dir("0.01")

    def run(src, out):
        return fs.run_review_feed_word_counts(spark, src, out, max_files=1)
    first, output, live = _incremental(run, os.path.join(folder, "review_feed.parquet"))
    before = _rows(first)
    commits = os.path.join(output, "checkpoint", "commits")
    # Forget the last two commits, as a crash before they were recorded
    # would; the restarted stream runs those batches again.
    for name in sorted((n for n in os.listdir(commits) if n.isdigit()), key=int)[-2:]:
        for f in (name, f".{name}.crc"):
            if os.path.exists(os.path.join(commits, f)):
                os.remove(os.path.join(commits, f))
    again = run(live, output)
    assert same_bag(_rows(again), before)


def test_word_count_changes_of_a_batch_depend_on_the_batch(spark):
    """Made-up reviews: only the words of new and replaced versions change."""
    live, output = (tempfile.mkdtemp(prefix=f"run-{n}-", dir="/tmp") for n in ("live", "out"))
    message = lambda seq, review, label, text: (seq, None, review, json.dumps(dict(review_id=review, business_id=1, label=label, text=text)))
    for batch in ([message(1, 1, 0, "bad food"), message(2, 2, 4, "good food"), message(3, 3, 0, "old")],
                  [message(5, 1, 4, "good food now"), message(4, 1, 0, "between"), message(6, 3, 2, "old")], [message(0, 2, 0, "late")]):
        spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(live)
        counts = fs.run_review_feed_word_counts(spark, live, output)
    assert {tuple(r) for r in counts.collect()} == {("food", 0, 2), ("good", 0, 2), ("now", 0, 1)}
    changes = fs.BatchLog(spark, f"{output}/changes", fs.COUNT_CHANGES_SCHEMA).read().where("batch_id > 0")
    assert {tuple(r)[:3] for r in changes.collect()} == {
        ("bad", -1, 0), ("food", -1, 1), ("good", 0, 1), ("now", 0, 1), ("old", -1, 0)}


def _payload(**fields) -> str:
    return json.dumps(fields)


def test_made_up_feed_versions_redeliveries_and_rejects(spark):
    # Made-up messages for the test: review 1 gets three versions, the
    # oldest of which arrives last; seq 1 is delivered twice, in two files;
    # the others are broken in the ways the validator must catch.
    t = "2024-03-01 10:00:00"
    files = [
        [(1, "2024-03-01 10:00:00", 1, _payload(review_id=1, business_id=9, label=4, text="good food",
                                                 written_at="2024-03-01T08:00:00Z")),
         (3, "2024-03-01 10:05:00", 1, _payload(review_id=1, business_id=9, label="0", text="bad food",
                                                 written_at="2024-03-01 09:30:00.5")),
         (4, "2024-03-01 10:06:00", 2, '{"review_id": 2, "label": 4, "text": "trunc')],
        [(1, "2024-03-01 10:00:00", 1, _payload(review_id=1, business_id=9, label=4, text="good food",
                                                 written_at="2024-03-01T08:00:00Z")),
         (2, "2024-03-01 10:04:00", 1, _payload(review_id=1, business_id=9, label=4.0, text="great",
                                                 written_at=t)),
         (5, "2024-03-01 11:00:00", 3, _payload(review_id=3, business_id=9, label=2.5, text="meh")),
         (6, "2024-03-01 11:01:00", 4, _payload(review_id=4, business_id=9, label=7, text="x")),
         (7, "2024-03-01 11:02:00", 5, _payload(review_id=5, business_id=9, label=0)),
         (8, "2024-03-01 12:30:00", 6, _payload(text="fine food", label=4, business_id=8, review_id=6))],
    ]
    src = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for i, rows in enumerate(files):
        df = spark.createDataFrame(
            [(s, a, rid, p) for s, a, rid, p in rows],
            "seq bigint, arrived_at string, review_id bigint, payload string")
        (df.select("seq", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), "review_id", "payload")
         .select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])
         .coalesce(1).write.parquet(os.path.join(src, f"batch-{i}")))
    _order_files(src)
    pattern = os.path.join(src, "batch-*")

    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    current = {r.review_id: r for r in fs.run_review_feed_upsert(spark, pattern, out, max_files=1).collect()}
    assert set(current) == {1, 6}
    assert (current[1].seq, current[1].label, current[1].text) == (3, 0, "bad food")
    assert current[6].label == 4 and current[6].business_id == 8

    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    status = {(r.seq, r.status) for r in fs.run_review_feed_parse(spark, pattern, out, max_files=1).collect()}
    assert status == {(1, "accepted"), (2, "accepted"), (3, "accepted"), (4, "invalid_json"),
                      (5, "bad_label"), (6, "bad_label"), (7, "no_text"), (8, "accepted")}

    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    words = {r.word: (r.used_negative, r.used_positive)
             for r in fs.run_review_feed_word_counts(spark, pattern, out, max_files=1).collect()}
    assert words == {"bad": (1, 0), "food": (1, 1), "fine": (0, 1)}

    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    hours = {r.hour.hour: (r.messages, r.invalid, r.late)
             for r in fs.run_feed_arrivals_hourly(spark, pattern, out, max_files=1).collect()}
    assert hours == {10: (4, 1, 1), 11: (3, 3, 0), 12: (1, 1, 0)}


def _order_files(folder: str) -> None:
    """Give the part files under ``folder``'s batch folders increasing
    modification times in folder order; the file source takes files in
    that order."""
    base = 1_700_000_000
    for i, name in enumerate(sorted(os.listdir(folder))):
        for part in os.listdir(os.path.join(folder, name)):
            os.utime(os.path.join(folder, name, part), (base + i * 10, base + i * 10))


def _feed_files(spark, files) -> str:
    src = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, "seq bigint, arrived_at string, review_id bigint, payload string")
        (df.select("seq", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"), "review_id", "payload")
         .select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])
         .coalesce(1).write.parquet(os.path.join(src, f"batch-{i}")))
    _order_files(src)
    return os.path.join(src, "batch-*")


def _message(seq, written, label=4, text="good"):
    # Made-up message for the test.
    return (seq, "2024-03-02 00:00:00", seq, _payload(review_id=seq, business_id=1, label=label, text=text,
                                                      written_at=written))


def test_event_time_windows_drop_very_late_messages(spark):
    pattern = _feed_files(spark, [
        [_message(1, "2024-03-01 10:05:00"), _message(2, "2024-03-01 10:50:00", label=9),
         _message(3, "2024-03-01 11:10:00"), _message(4, "2024-03-01 12:20:00")],
        # Seq 1 again: a redelivery, counted once.
        [_message(1, "2024-03-01 10:05:00"), _message(6, "2024-03-01 13:30:00")],
        # Written long before the watermark set by the batches before
        # (12:20 - 1 hour): dropped.
        [_message(5, "2024-03-01 08:00:00")],
        # Moves the watermark past 14:00, so hours up to 13:00 are final.
        [_message(7, "2024-03-01 16:00:00")],
    ])
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    got = {r.hour.hour: (r.messages, r.accepted) for r in
           fs.run_feed_event_time_windows(spark, pattern, out, lateness="1 hour", max_files=1).collect()}
    assert got == {10: (2, 1), 11: (1, 1), 12: (1, 1), 13: (1, 1)}


def test_history_watermark_windows_drop_rows_arriving_too_late(spark):
    from tally.sources.tables import HISTORY_SCHEMA

    def snap(qid, start, status="SUCCESS", fetched="2024-03-02 00:00:00", ms=100):
        # Made-up history snapshot for the test.
        return (qid, "select 1", "BENCH_DB", None, "BENCH_SVC", "WH", "Small", status, None, None,
                start, start, ms, 1, 0, None, fetched)

    files = [[snap("a", "2024-03-01 10:05:00"), snap("b", "2024-03-01 10:40:00", status="RUNNING"),
              snap("c", "2024-03-01 12:10:00", status="FAILED_WITH_ERROR", ms=300)],
             [snap("b", "2024-03-01 10:40:00", ms=500), snap("a", "2024-03-01 10:05:00")],
             [snap("d", "2024-03-01 07:00:00")],
             [snap("e", "2024-03-01 15:30:00")]]
    src = tempfile.mkdtemp(prefix="run-hist-", dir="/tmp")
    for i, rows in enumerate(files):
        df = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in HISTORY_SCHEMA.fields))
        (df.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])
         .coalesce(1).write.parquet(os.path.join(src, f"batch-{i}")))
    _order_files(src)
    out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    got = {r.hour.hour: (r.queries, r.failed, r.mean_milli) for r in
           hs.run_history_watermark_windows(spark, os.path.join(src, "batch-*"), out, lateness="1 hour",
                                            max_files=1).collect()}
    # b finishes within the bound and counts; d (07:00) arrives too late;
    # a's second copy is a repeat; 15:00 is still open.
    assert got == {10: (2, 0, 300.0), 12: (1, 1, 300.0)}


def test_compacted_tables_read_the_same(spark):
    folder = sf_dir("0.01")
    staged = _split(os.path.join(folder, "review_feed.parquet"), 6)
    live = tempfile.mkdtemp(prefix="run-live-", dir="/tmp")
    output = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    _deliver(staged, live, 3)
    fs.run_review_feed_upsert(spark, live, output, max_files=1)
    assert fs.compact_reviews(spark, output) == 2
    _deliver(staged, live, 6)
    got = fs.run_review_feed_upsert(spark, live, output, max_files=1)
    want = sig_rows(duck(folder).execute(fj.REVIEW_FEED_UPSERT_SQL).fetchall())
    assert same_bag(_rows(got), want)
    assert fs.compact_reviews(spark, output) == 5
    assert same_bag(_rows(fs.current_reviews(fs.BatchLog(spark, f"{output}/versions", fs.VERSION_SCHEMA))), want)

    h_staged = _split(os.path.join(folder, "query_history.parquet"), 4)
    h_live = tempfile.mkdtemp(prefix="run-live-", dir="/tmp")
    h_out = tempfile.mkdtemp(prefix="run-out-", dir="/tmp")
    _deliver(h_staged, h_live, 2)
    hs.run_query_history_latest(spark, h_live, h_out, max_files=1)
    assert hs.compact_history(spark, h_out) == 1
    _deliver(h_staged, h_live, 4)
    got = hs.run_query_history_latest(spark, h_live, h_out, max_files=1)
    assert same_bag(_rows(got), sig_rows(duck(folder).execute(r.QUERY_HISTORY_LATEST_SQL).fetchall()))


def test_version_history_does_not_depend_on_the_order_of_arrival(spark):
    folder = sf_dir("0.001")
    staged = _split(os.path.join(folder, "review_feed.parquet"), 5)
    for i, name in enumerate(sorted(os.listdir(staged), reverse=True)):
        os.utime(os.path.join(staged, name), (1_700_000_000 + i, 1_700_000_000 + i))  # newest messages first
    history = vh.run_review_version_history(spark, staged, tempfile.mkdtemp(prefix="run-out-", dir="/tmp"), max_files=1)
    assert same_bag(_rows(history), sig_rows(duck(folder).execute(vh.REVIEW_VERSION_HISTORY_SQL).fetchall()))
    last = history.agg(F.max("valid_from")).first()[0]
    current = fj.latest_accepted(spark, folder).select("review_id", "seq")
    assert same_bag(_rows(vh.reviews_as_of(history, last).select("review_id", "seq")), _rows(current))
