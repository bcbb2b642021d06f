"""Jobs that run a user's own Python logic through the UDF hooks, each doing a
piece of click analytics the built-in operators would otherwise do."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import udfs
from ..operators.keyed import KeyedProcessor, keyed_process
from ..operators.lateness import bounded_watermark
from ..sources.tables import read_table
from ..functions.time import epoch_ms


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_events")


def normalise_url(urls: pd.Series) -> pd.Series:
    """A user map: URL path in lower case without trailing spaces or slash."""
    return urls.str.strip().str.lower().str.rstrip("/")


def is_human(users: pd.Series) -> pd.Series:
    """A user predicate: drop the known crawler and probe accounts."""
    return ~users.isin(["crawler_q7", "uptime_probe"])


def udf_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per normalised URL from human users: a user map, predicate and key function."""
    clicks = _clicks(spark, base_dir).where(F.col("url").isNotNull())
    humans = udfs.keep_where(clicks, is_human, "user_name")
    keyed = udfs.key_by(humans, normalise_url, "url", out="page")
    return keyed.groupBy("page").agg(F.count(F.lit(1)).alias("views"))


def udf_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text line's words with their positions, from a user's row-to-rows function."""
    schema = T.StructType([T.StructField("line_id", T.LongType()),
                           T.StructField("pos", T.IntegerType()),
                           T.StructField("word", T.StringType())])

    def words(row: dict):
        for i, w in enumerate(str(row["value"]).split()):
            yield (row["line_id"], i, w)

    lines = read_table(spark, base_dir, "text_lines").select("line_id", "value")
    return udfs.flat_map(lines, words, schema)


class _TaggingMap:
    """A user map with set-up and tear-down: tags rows with the task that saw them."""

    def open(self, partition_id: int, attempt: int) -> None:
        self.partition_id, self.attempt, self.rows = partition_id, attempt, 0

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        self.rows += len(batch)
        return pd.DataFrame({"seq": batch["seq"], "user_name": batch["user_name"],
                             "task_partition": self.partition_id, "task_attempt": self.attempt})

    def close(self) -> None:
        self.rows = 0


def udf_rich_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click tagged with the partition and attempt of the task that mapped it."""
    schema = "seq long, user_name string, task_partition int, task_attempt int"
    return udfs.rich_map(_clicks(spark, base_dir).select("seq", "user_name"), _TaggingMap, schema)


class MeanTimestamp:
    """A user aggregate: integer mean of event times, as (sum, count) accumulators."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        return (acc[0] + int(row["ts_ms"]), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return (acc[1], acc[0] // acc[1])


def udf_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean click time per user and 10 ms window through a user aggregate."""
    clicks = (_clicks(spark, base_dir).where(F.col("ts").isNotNull())
              .select("user_name", epoch_ms("ts").alias("ts_ms")))
    clicks = clicks.withColumn("window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(10)))
    schema = T.StructType([T.StructField("clicks", T.LongType()),
                           T.StructField("mean_ts_ms", T.LongType())])
    return udfs.aggregate(clicks, ["user_name", "window_start_ms"], MeanTimestamp(), schema)


def summarise_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """A user's window function: clicks and distinct URLs of each window."""
    keys = ["user_name", "window_start_ms", "window_end_ms"]
    return (rows.groupby(keys, sort=False)
            .agg(clicks=("ts", "size"), distinct_urls=("url", "nunique"))
            .reset_index())


def udf_process_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 10 s window, clicks and distinct URLs from a function of all its rows."""
    schema = ("user_name string, window_start_ms long, window_end_ms long, "
              "clicks long, distinct_urls long")
    return udfs.process_windows_batched(_clicks(spark, base_dir).select("user_name", "url", "ts"),
                                        ["user_name"], "ts", "10 seconds", summarise_windows, schema)


def count_both_sides(orders: pd.DataFrame, clicks: pd.DataFrame) -> pd.DataFrame:
    """A user's co-group function: orders and clicks of each user and window."""
    keys = ["user_name", "window_start_ms"]
    o = orders.groupby(keys).size().rename("orders")
    c = clicks.groupby(keys).size().rename("clicks")
    return pd.concat([o, c], axis=1).fillna(0).astype("int64").reset_index()


def udf_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 10 s window, orders and clicks counted by a function of both groups."""
    orders = (read_table(spark, base_dir, "web_orders")
              .select("user_name", (F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(10_000)))
                      .alias("window_start_ms"), "order_id"))
    clicks = (_clicks(spark, base_dir).where(F.col("ts").isNotNull())
              .select("user_name", (F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(10_000)))
                      .alias("window_start_ms"), "seq"))
    schema = "user_name string, window_start_ms long, orders long, clicks long"
    return udfs.cogroup_batched(orders, clicks, ["user_name", "window_start_ms"],
                                count_both_sides, schema)


class InactivityAlerts(KeyedProcessor):
    """A user's keyed logic: count clicks, and when the watermark passes 30 s
    after a user's latest click, report the idle user with the clicks since
    the previous alert."""

    GAP_MS = 30_000

    def process(self, row, ctx):
        ctx.state["n"] = ctx.state.get("n", 0) + 1
        ctx.state["last"] = max(ctx.state.get("last", row["ts_ms"]), row["ts_ms"])
        ctx.register_timer(int(row["ts_ms"]) + self.GAP_MS)
        return ()

    def on_timer(self, at, ctx):
        if at != ctx.state.get("last", 0) + self.GAP_MS:
            return ()
        n, ctx.state["n"] = ctx.state.get("n", 0), 0
        return [(ctx.key, at, n)]


def udf_keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user inactivity alerts from ordered keyed logic with event-time timers."""
    clicks = _clicks(spark, base_dir).where(F.col("ts").isNotNull())
    marked = bounded_watermark(clicks.select("seq", "user_name", "ts"), "2 seconds")
    rows = marked.select("seq", "user_name", epoch_ms("ts").alias("ts_ms"), "wm_ms")
    schema = "user_name string, idle_at_ms long, clicks long"
    return keyed_process(rows, "user_name", ["seq"], InactivityAlerts, schema, watermark="wm_ms")


def student_fields_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student as three rows: id, name and age as text, by a table function called from SQL."""
    udfs.register_table_functions(spark)
    students = read_table(spark, base_dir, "student_records")
    return spark.sql("SELECT s.seq, f.pos, f.value FROM {students} s, LATERAL field_rows(s.id, s.name, s.age) f", students=students)
