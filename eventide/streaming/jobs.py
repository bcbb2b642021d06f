"""Structured Streaming forms of the click-analytics jobs.

Every job takes its input folder, output folders and a checkpoint location as
arguments and returns the started ``StreamingQuery``. Progress (source offsets,
aggregation state, committed batches) lives in the checkpoint, so a job stopped
at any point and started again with the same checkpoint neither loses nor
repeats rows:

* file sinks commit through Spark's metadata log (exactly once);
* ``foreachBatch`` writers write each micro-batch into its own folder named by
  the batch id, with overwrite, so a replayed batch replaces its own output.

``trigger`` is a dict passed to ``DataStreamWriter.trigger``, e.g.
``{"processingTime": "10 seconds"}`` for a long-running job or
``{"availableNow": True}`` to drain what has landed and stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import parse_duration_ms
from ..operators.transforms import parse_click_log, route, tokens
from ..operators.windows import url_views, window_counts, with_bounds_ms
from ..session import prepare
from ..sinks import files
from ..sources.tables import read_table_stream
from . import keyed_state

BATCH_COL = "batch_id"
#: Folders of a keyed table that are merged into one.
MERGED = 8
#: A token's place in the stream is its line's number times two to this, plus its position in the line.
LINE_BITS = 20


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **writer_opts):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    for k, v in writer_opts.items():
        w = getattr(w, k)(*v) if isinstance(v, tuple) else getattr(w, k)(v)
    return w.trigger(**(trigger or {"processingTime": "10 seconds"}))


def click_log_ingest(spark: SparkSession, landing: str, clicks_out: str, quarantine_out: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Parse click-log files landing in ``landing`` (``raw_log_lines*.parquet``).

    Parsed rows go to ``clicks_out``, rows with an error to ``quarantine_out``, by one
    query each. Both are written through Spark's file sink, whose log of finished files
    keeps a repeated batch from being read twice by the streams that follow.
    """
    prepare(spark)
    lines = read_table_stream(spark, landing, "raw_log_lines", max_files_per_trigger)
    parsed = parse_click_log(lines, keep=("seq", "arrival_ts"))
    good, bad = parsed.where(F.col("error").isNull()).drop("error"), parsed.where(F.col("error").isNotNull())
    return [_start(rows, f"{checkpoint}/{name}", trigger, format="parquet", option=("path", out)).start()
            for name, rows, out in (("clicks", good, clicks_out), ("quarantine", bad, quarantine_out))]


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder of ``batch_id=<n>`` outputs, without the batch column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path).drop(BATCH_COL)


PARSED_CLICKS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])
QUARANTINED = T.StructType(list(PARSED_CLICKS.fields) + [T.StructField("error", T.StringType())])


def checkpointed_copy(spark: SparkSession, landing: str, table: str, out: str,
                      checkpoint: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy a table's files landing in ``landing`` into a Parquet table at ``out``,
    unchanged, saving progress every trigger (10 s by default)."""
    prepare(spark)
    rows = read_table_stream(spark, landing, table, max_files_per_trigger)
    return _start(rows, checkpoint, trigger, format="parquet", option=("path", out)).start()


def url_views_stream(spark: SparkSession, landing: str, size: str, slide: str | None,
                     delay: str, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Windowed views per URL, appended once the watermark (``delay``) closes a window."""
    prepare(spark)
    clicks = read_table_stream(spark, landing, "click_events").withWatermark("ts", delay)
    counts = url_views(clicks, size, slide)
    return _start(counts, checkpoint, trigger, format="parquet", option=("path", out),
                  outputMode="append").start()


def keyed_upsert_writer(path: str, keys: list[str] | None = None):
    """A ``foreachBatch`` function that stores each batch's changed rows.

    The keyed table is a log of batches; :func:`read_keyed_table` keeps, per
    key, the row of the latest batch, so each update replaces the stored value.
    With ``keys`` the log is kept short: every ``MERGED`` batches are merged into one
    folder that has each key once, every ``MERGED`` of these into a larger one, and so on.
    A batch that is repeated after a failure repeats its merges. Merged batches
    stay on disk, but are not read again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_segment(path, 0, batch_id))
        level = 1
        while keys and (batch_id + 1) % MERGED**level == 0:
            below = [(level - 1, batch_id - k * MERGED**(level - 1)) for k in range(MERGED)]
            merged = _latest(_read_segments(batch.sparkSession, path, below, batch.schema), keys, batch.columns)
            merged.write.mode("overwrite").parquet(_segment(path, level, batch_id))
            level += 1
    return write


def _segment(path: str, level: int, last: int) -> str:
    """The folder of the ``MERGED**level`` batches up to ``last``."""
    return f"{path}/{BATCH_COL}={last}" if level == 0 else f"{path}-merged/level={level}/{BATCH_COL}={last}"


def _read_segments(spark: SparkSession, path: str, segments: list[tuple[int, int]], schema: T.StructType) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(_segment(path, *s)).withColumn(BATCH_COL, F.lit(s[1]).cast("long")) for s in segments]
    return reduce(DataFrame.unionByName, parts)


def _latest(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def live_segments(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Level and last batch of the fewest folders that together hold all batches; empty if none were merged."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    storage = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(folder(f"{path}-merged")):
        return []
    names = [f.getPath().getName() for f in storage.listStatus(folder(path))]
    end, found = 1 + max(int(n.split("=")[1]) for n in names if n.startswith(BATCH_COL)), []
    while end:
        level = 0
        while end % MERGED**(level + 1) == 0 and storage.exists(folder(f"{_segment(path, level + 1, end - 1)}/_SUCCESS")):
            level += 1
        found.append((level, end - 1))
        end -= MERGED**level
    return found


def read_keyed_table(spark: SparkSession, path: str, keys: list[str],
                     schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table written by :func:`keyed_upsert_writer`."""
    segments = live_segments(spark, path)
    if segments:
        rows = _read_segments(spark, path, segments, schema)
    else:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])).parquet(path)
    return _latest(rows, keys, schema.names)


URL_COUNTS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("visit_count", T.LongType()),
])


def url_view_counts_upsert(spark: SparkSession, landing: str, size: str, table: str,
                           checkpoint: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tumbling views per URL kept in a keyed table, updated every micro-batch.

    No watermark is set, so no row is ever dropped as late; the state holds
    every (url, window) seen, in the configured state store.
    """
    prepare(spark)
    clicks = read_table_stream(spark, landing, "click_events", max_files_per_trigger)
    counts = with_bounds_ms(window_counts(clicks.where(F.col("url").isNotNull()),
                                          ["url"], "ts", size))
    counts = counts.select("url", "window_start_ms", "window_end_ms", "visit_count")
    return _start(counts, checkpoint, trigger, outputMode="update",
                  foreachBatch=keyed_upsert_writer(table, ["url", "window_start_ms"])).start()


WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("n", T.LongType())])


def word_count_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-word counts over text-line files landing in ``landing``, with the
    changed counts of every micro-batch stored in a keyed table."""
    prepare(spark)
    lines = read_table_stream(spark, landing, "text_lines", max_files_per_trigger)
    counts = tokens(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, trigger, outputMode="update",
                  foreachBatch=keyed_upsert_writer(table, ["word"])).start()


CLICK_COUNTS = T.StructType([T.StructField("user_name", T.StringType()),
                             T.StructField("n", T.LongType())])


def running_click_count_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each user's click count so far, with the counts changed in every
    micro-batch stored in a keyed table (latest batch wins)."""
    prepare(spark)
    clicks = read_table_stream(spark, landing, "click_events", max_files_per_trigger)
    counts = clicks.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, checkpoint, trigger, outputMode="update",
                  foreachBatch=keyed_upsert_writer(table, ["user_name"])).start()


def routed_clicks_stream(spark: SparkSession, landing: str, routes: dict[str, str], out: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clicks delivered to one folder per route (``route=<name>``): the named
    users' routes, and ``main`` for everyone else."""
    prepare(spark)
    clicks = read_table_stream(spark, landing, "click_events")
    routed = route(clicks, "user_name", routes)
    return _start(routed, checkpoint, trigger, format="parquet", option=("path", out),
                  partitionBy="route").start()


RECONCILED = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("app_seq", T.LongType()),
    T.StructField("third_seq", T.LongType()), T.StructField("status", T.StringType()),
])


def reconciliation_stream(spark: SparkSession, landing: str, tolerance: str, delay: str,
                          out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Match the two payment feeds landing in ``landing`` as streams.

    A full outer stream-stream join on the order id within ``tolerance``;
    watermarks (``delay`` of disorder on each feed) bound the join state, and a
    payment still unmatched once event time passes ``tolerance`` after it is
    written as missing its counterpart. Null ids never match.
    """
    prepare(spark)
    tol = parse_duration_ms(tolerance)
    app = (read_table_stream(spark, landing, "app_payments").withWatermark("ts", delay)
           .select(F.col("order_id").alias("a_id"), F.col("seq").alias("app_seq"), F.col("ts").alias("a_ts")))
    third = (read_table_stream(spark, landing, "third_party_payments").withWatermark("ts", delay)
             .select(F.col("order_id").alias("b_id"), F.col("seq").alias("third_seq"), F.col("ts").alias("b_ts")))
    cond = F.expr(f"a_id = b_id AND b_ts >= a_ts - INTERVAL {tol} MILLISECONDS "
                  f"AND b_ts <= a_ts + INTERVAL {tol} MILLISECONDS")
    joined = app.join(third, cond, "full_outer")
    status = (F.when(F.col("app_seq").isNotNull() & F.col("third_seq").isNotNull(), F.lit("matched"))
               .when(F.col("app_seq").isNotNull(), F.lit("missing_third_party"))
               .otherwise(F.lit("missing_app")))
    rows = joined.select(F.coalesce("a_id", "b_id").alias("order_id"), "app_seq", "third_seq",
                         status.alias("status"))
    return _start(rows, checkpoint, trigger, format="parquet", option=("path", out),
                  outputMode="append").start()


LATE_ROWS = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
])

_TAGGED = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("visit_count", T.LongType()),
])


def _lateness_tagger(size_ms: int, lateness_ms: int):
    """State per (url, window): the accepted count. Rows are tagged against the
    watermark at the start of the micro-batch. Spark drops rows behind the watermark
    before a step with an event-time timeout sees them, so the step wakes up by the
    wall clock: every second it drops windows whose lateness has passed."""
    import pandas as pd

    cols = [f.name for f in _TAGGED.fields]

    def tag(key, batches, state):
        url, start = key
        end = int(start) + size_ms
        wm = state.getCurrentWatermarkMs()  # 0 means no watermark yet
        expired = wm > 0 and wm >= end - 1 + lateness_ms
        if state.hasTimedOut:
            records = []
        else:
            status = "late" if expired else "allowed" if wm > 0 and wm >= end - 1 else "on_time"
            records = [(url, int(start), end, int(q), t, status, None)
                       for pdf in batches for q, t in zip(pdf["seq"], pdf["ts"])]
            if not expired:
                count = (state.get[0] if state.exists else 0) + len(records)
                state.update((count,))
                records.append((url, int(start), end, None, None, "count", count))
        if expired and state.exists:
            state.remove()
        elif state.exists:
            state.setTimeoutDuration(1000)
        yield pd.DataFrame.from_records(records, columns=cols)

    return tag


def url_views_lateness_stream(spark: SparkSession, clicks_dir: str, size: str, delay: str,
                              lateness: str, counts_table: str, late_out: str, checkpoint: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Views per URL and tumbling window over parsed clicks (the output of
    :func:`click_log_ingest`), accepting late rows for ``lateness`` and
    diverting later ones.

    Each row is tagged on time, allowed or late against the watermark
    (``delay`` of disorder) at the start of its micro-batch; late rows go to
    ``late_out`` and accepted counts to the keyed table ``counts_table``. A
    window's count is dropped from state once the watermark is ``lateness`` past
    its end. Tags equal the per-row batch form when each micro-batch holds one
    row; with larger batches the watermark moves per batch. The query runs until
    it is stopped, whatever the trigger.
    """
    prepare(spark)
    size_ms, late_ms = parse_duration_ms(size), parse_duration_ms(lateness)
    reader = spark.readStream.schema(PARSED_CLICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark's watermark is the largest time minus the delay; ours is one
    # millisecond lower, hence the extra millisecond.
    clicks = (reader.parquet(clicks_dir)
              .where(F.col("ts").isNotNull() & F.col("url").isNotNull())
              .withWatermark("ts", f"{parse_duration_ms(delay) + 1} milliseconds")
              .withColumn("window_start_ms", F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(size_ms))))
    tagged = (clicks.select("url", "window_start_ms", "seq", "ts")
              .groupBy("url", "window_start_ms")
              .applyInPandasWithState(_lateness_tagger(size_ms, late_ms), _TAGGED,
                                      "count long", "append", "ProcessingTimeTimeout"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.where(F.col("status") == "late").select("url", "window_start_ms", "seq", "ts")
         .write.mode("overwrite").parquet(f"{late_out}/{BATCH_COL}={batch_id}"))
        (batch.where(F.col("status") == "count")
         .select("url", "window_start_ms", "window_end_ms", "visit_count")
         .write.mode("overwrite").parquet(f"{counts_table}/{BATCH_COL}={batch_id}"))
        batch.unpersist()

    return _start(tagged, checkpoint, trigger, foreachBatch=write).start()


UNION_CLICKS = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def union_click_streams(spark: SparkSession, clicks_landing: str, log_landing: str,
                        delay: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """The click table's files and the parsed click log as one stream of
    clicks tagged by source. Each input has its own watermark; the union's
    event-time progress is the smaller of the two (Spark's default ``min``
    policy for several watermarks), so neither input's rows count as late
    because the other ran ahead."""
    prepare(spark)
    table = (read_table_stream(spark, clicks_landing, "click_events").withWatermark("ts", delay)
             .select(F.lit("click_events").alias("source"), "seq", "user_name", "url", "ts"))
    log = (parse_click_log(read_table_stream(spark, log_landing, "raw_log_lines"))
           .where(F.col("error").isNull()).withWatermark("ts", delay)
           .select(F.lit("raw_log_lines").alias("source"), "seq", "user_name", "url", "ts"))
    return _start(table.unionByName(log), checkpoint, trigger, format="parquet",
                  option=("path", out)).start()


FIRED_TIMERS = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("timer_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()),
])


def event_time_timers_stream(spark: SparkSession, landing: str, delay: str, out: str,
                             checkpoint: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Each click sets an event-time timer ``delay`` after its time for its
    user (one per user and time); every timer is written with the watermark
    at which it fired. The watermark is the largest time so far minus 1 ms.

    Pending timers are kept per user and minute, so no user's timers gather in one
    state. The step wakes up by the wall clock, since Spark keeps clicks behind the
    watermark from steps with event-time timeouts: their timers fire too, at once if
    they are due. The query runs until it is stopped, whatever the trigger.
    """
    import pandas as pd

    prepare(spark)
    delay_ms = parse_duration_ms(delay)
    cols = [f.name for f in FIRED_TIMERS.fields]

    def fire(key, batches, state):
        pending = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            for pdf in batches:
                pending.update(int(t) + delay_ms for t in pdf["ts_ms"].unique())
        wm = state.getCurrentWatermarkMs()
        due = sorted(t for t in pending if t <= wm)
        pending.difference_update(due)
        if pending:
            state.update((sorted(pending),))
            state.setTimeoutDuration(1000)
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(key[0], t, wm) for t in due], columns=cols)

    clicks = (read_table_stream(spark, landing, "click_events", max_files_per_trigger)
              .where(F.col("ts").isNotNull())
              .withWatermark("ts", "1 millisecond")
              .select("user_name", "ts", F.unix_millis("ts").alias("ts_ms"),
                      F.floor(F.unix_millis("ts") / 60_000).alias("minute")))
    fired = clicks.groupBy("user_name", "minute").applyInPandasWithState(
        fire, FIRED_TIMERS, "pending array<long>", "append", "ProcessingTimeTimeout")
    return _start(fired, checkpoint, trigger, format="parquet", option=("path", out)).start()


ORDER_CLICK_PAIRS = T.StructType([
    T.StructField("order_seq", T.LongType()), T.StructField("click_seq", T.LongType()),
    T.StructField("user_name", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("order_ts", T.TimestampType()),
    T.StructField("click_ts", T.TimestampType()),
])


def order_click_interval_join_stream(spark: SparkSession, landing: str, lower: str, upper: str,
                                     delay: str, out: str, checkpoint: str,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Each order with its user's clicks from ``lower`` to ``upper`` around the
    order time (both ends included), as a stream-stream join of the two feeds
    landing in ``landing``. Watermarks (``delay`` of disorder on each feed) and
    the time range let Spark drop join state once no later row can match."""
    prepare(spark)
    lo, hi = parse_duration_ms(lower), parse_duration_ms(upper)
    orders = (read_table_stream(spark, landing, "web_orders").withWatermark("ts", delay)
              .select(F.col("seq").alias("order_seq"), "order_id",
                      F.col("user_name").alias("o_user"), F.col("ts").alias("order_ts")))
    clicks = (read_table_stream(spark, landing, "click_events").where(F.col("ts").isNotNull())
              .withWatermark("ts", delay)
              .select(F.col("seq").alias("click_seq"), F.col("user_name").alias("c_user"), "url",
                      F.col("ts").alias("click_ts")))
    cond = F.expr(f"o_user = c_user AND click_ts >= order_ts + INTERVAL {lo} MILLISECONDS "
                  f"AND click_ts <= order_ts + INTERVAL {hi} MILLISECONDS")
    pairs = orders.join(clicks, cond, "inner").select(
        "order_seq", "click_seq", F.col("o_user").alias("user_name"), "order_id", "url",
        "order_ts", "click_ts")
    return _start(pairs, checkpoint, trigger, format="parquet", option=("path", out)).start()


COGROUPED = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("order_ids", T.ArrayType(T.StringType())),
    T.StructField("click_seqs", T.ArrayType(T.LongType())),
])


def order_click_cogroup_stream(spark: SparkSession, landing: str, size: str, delay: str,
                               out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per user and tumbling window, the order ids and click seqs of both feeds
    side by side, written once the watermark of the slower feed closes the
    window. A tagged union and one windowed aggregation: nothing is paired."""
    prepare(spark)
    size_ms = parse_duration_ms(size)
    orders = (read_table_stream(spark, landing, "web_orders").withWatermark("ts", delay)
              .select("user_name", "ts", F.col("order_id").alias("__o"),
                      F.lit(None).cast("long").alias("__c")))
    clicks = (read_table_stream(spark, landing, "click_events").where(F.col("ts").isNotNull())
              .withWatermark("ts", delay)
              .select("user_name", "ts", F.lit(None).cast("string").alias("__o"),
                      F.col("seq").alias("__c")))
    grouped = (orders.unionByName(clicks)
               .groupBy("user_name", F.window("ts", f"{size_ms} milliseconds").alias("w"))
               .agg(F.array_sort(F.collect_list("__o")).alias("order_ids"),
                    F.array_sort(F.collect_list("__c")).alias("click_seqs"))
               .select("user_name", F.col("w.start").alias("window_start"), "order_ids", "click_seqs"))
    return _start(grouped, checkpoint, trigger, format="parquet", option=("path", out),
                  outputMode="append").start()


LEADER = T.StructType([T.StructField("leader_id", T.LongType()),
                       T.StructField("leader_count", T.LongType()),
                       T.StructField("leader_seq", T.LongType())])


def running_leader_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The id with the most student records so far (the newer winning ties),
    after every micro-batch.

    State keeps each id's count and last seq; a batch's changed ids are the
    only candidates to overtake, so the stored leader is merged with their best
    and written to the batch's own folder (a replayed batch rewrites it).
    """
    prepare(spark)
    students = read_table_stream(spark, landing, "student_records", max_files_per_trigger)
    per_id = students.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        cand = batch.select(F.struct(F.col("n").alias("c"), F.col("last_seq").alias("s"),
                                     F.col("id").alias("i")).alias("b"))
        if batch_id:
            cand = cand.unionByName(
                session.read.schema(LEADER).parquet(f"{out}/{BATCH_COL}={batch_id - 1}")
                .select(F.struct(F.col("leader_count").alias("c"), F.col("leader_seq").alias("s"),
                                 F.col("leader_id").alias("i")).alias("b")))
        best = cand.agg(F.max("b").alias("b")).where(F.col("b").isNotNull())
        (best.select(F.col("b.i").alias("leader_id"), F.col("b.c").alias("leader_count"),
                     F.col("b.s").alias("leader_seq"))
         .write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}"))

    return _start(per_id, checkpoint, trigger, outputMode="update", foreachBatch=write).start()


def read_leader(spark: SparkSession, out: str) -> DataFrame:
    """The leader after the latest written micro-batch."""
    rows = spark.read.schema(T.StructType(list(LEADER.fields)
                                          + [T.StructField(BATCH_COL, T.LongType())])).parquet(out)
    return rows.orderBy(F.desc(BATCH_COL)).limit(1).drop(BATCH_COL)


def _append(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return _start(rows, checkpoint, trigger, format="parquet", option=("path", out), outputMode="append").start()


def record_trace_stream(spark: SparkSession, landing: str, disorder: int, out: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After every student record, its id's previous age, sums, extremes and whether the age was sent
    before (:class:`.keyed_state.RecordTrace`). Records may land up to ``disorder`` positions late."""
    students = read_table_stream(spark, landing, "student_records", max_files_per_trigger)
    return _append(keyed_state.in_order(students, "id", keyed_state.RecordTrace(), disorder), out, checkpoint, trigger)


def word_trace_stream(spark: SparkSession, landing: str, disorder: int, out: str, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After every token, how often its word has occurred so far. Lines may land up to ``disorder`` lines late."""
    lines = read_table_stream(spark, landing, "text_lines", max_files_per_trigger)
    placed = tokens(lines, keep=("line_id",)).withColumn("seq", F.shiftleft("line_id", LINE_BITS) + F.col("pos"))
    return _append(keyed_state.in_order(placed, "word", keyed_state.Occurrences(), disorder << LINE_BITS), out, checkpoint, trigger)


def count_windows_stream(spark: SparkSession, landing: str, size: int, slide: int, disorder: int, out: str, checkpoint: str,
                         trigger: dict | None = None, whole: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After every ``slide``-th click of a user, a result over the last ``size`` (:class:`.keyed_state.CountWindows`)."""
    clicks = read_table_stream(spark, landing, "click_events", max_files_per_trigger)
    return _append(keyed_state.in_order(clicks, "user_name", keyed_state.CountWindows(size, slide, whole), disorder), out, checkpoint, trigger)


def user_sessions_stream(spark: SparkSession, landing: str, gap: str, delay: str, out: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One row per user session, written when the watermark (``delay`` of disorder) has passed its end.

    Open sessions are kept as intervals in Spark's state, which joins two of them when a late
    click closes the gap. Clicks exactly ``gap`` apart share a session, so Spark's gap, at which
    sessions part, is a microsecond longer.
    """
    gap_us = parse_duration_ms(gap) * 1000
    clicks = (read_table_stream(spark, landing, "click_events", max_files_per_trigger)
              .where(F.col("ts").isNotNull()).withWatermark("ts", delay))
    sessions = (clicks.groupBy("user_name", F.session_window("ts", f"{gap_us + 1} microseconds").alias("s"))
                .agg(F.count(F.lit(1)).alias("clicks"))
                .select("user_name", F.col("s.start").alias("session_start"),
                        (F.col("s.end") - F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "clicks"))
    return _append(sessions, out, checkpoint, trigger)


def rolling_text_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None,
                        max_records_per_file: int = 1_000_000, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clicks as lines of text in one folder per hour of event time. A file ends with its trigger
    interval or after ``max_records_per_file`` lines; :func:`.files.read_rolling_text` reads them back."""
    rows = files.rolling_text_rows(read_table_stream(spark, landing, "click_events", max_files_per_trigger))
    return _start(rows.select("bucket", "line"), checkpoint, trigger, format="text", partitionBy="bucket",
                  option=("maxRecordsPerFile", max_records_per_file)).start(out)


def clicks_by_date_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clicks as Parquet in one folder per date of event time, committed with every batch."""
    rows = files.with_event_date(read_table_stream(spark, landing, "click_events", max_files_per_trigger))
    return _start(rows, checkpoint, trigger, format="parquet", partitionBy="event_date").start(out)
