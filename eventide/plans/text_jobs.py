"""Jobs over text lines and student records: word counts, filters, formats,
and the running aggregates and keyed state of student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import render_student
from ..operators import running as run_ops
from ..operators import transforms
from ..operators.scan import running
from ..sources.tables import read_table

# Label the labelled-sum state puts before each running sum.
STATE_LABEL = "通过 Aggregate 算的结果为 "


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def _students(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "student_records")


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each exact token, splitting lines at single spaces."""
    return transforms.word_count(_lines(spark, base_dir))


def word_count_running(spark: SparkSession, base_dir: str) -> DataFrame:
    """After every token occurrence (by line, then position), the word's count so far."""
    toks = transforms.tokens(_lines(spark, base_dir), keep=("line_id",))
    counted = running(toks, "line_id", {"n": ("sum", F.lit(1))}, keys=["word"],
                      tiebreak=["pos"], bits=12)
    return counted.select("line_id", F.col("pos").cast("int"), "word", F.col("n").cast("long"))


def line_length_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines longer than ten Unicode code points."""
    return transforms.longer_than(_lines(spark, base_dir), "value", 10).select("line_id", "value")


def student_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student as ``id ^ name ^ age``."""
    return transforms.join_fields(_students(spark, base_dir), ["id", "name", "age"],
                                  " ^ ").select("seq", "text")


def student_fields_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student as three rows: id, name and age as text."""
    flat = transforms.fields_to_rows(_students(spark, base_dir), ["id", "name", "age"])
    return flat.select("seq", F.col("pos").cast("int"), "value")


def render_student_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student as ``Student{id=I, name='N', age=A}``."""
    s = _students(spark, base_dir)
    return s.select("seq", render_student("id", "name", "age").alias("text"))


def running_sum_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of age per id; the name stays that of the id's first record."""
    s = run_ops.first_value(_students(spark, base_dir), "id", "name")
    r = run_ops.running_agg(s, "id", "age", "sum", "age_sum")
    return r.select("seq", "id", "name", F.col("age_sum").cast("long"))


def _running_extreme(spark: SparkSession, base_dir: str, op: str, out: str) -> DataFrame:
    s = run_ops.first_value(_students(spark, base_dir), "id", "name")
    r = run_ops.running_agg(s, "id", "age", op, out)
    return r.select("seq", "id", "name", F.col(out).cast("int"))


def running_max_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running maximum of age per id; the name stays that of the id's first record."""
    return _running_extreme(spark, base_dir, "max", "age_max")


def running_min_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum of age per id; the name stays that of the id's first record."""
    return _running_extreme(spark, base_dir, "min", "age_min")


def _running_by(spark: SparkSession, base_dir: str, largest: bool) -> DataFrame:
    r = run_ops.running_extreme_row(_students(spark, base_dir), "id", "age", largest,
                                    ["name", "age"])
    return r.select("seq", "id", "best_seq", F.col("best_name").alias("name"),
                    F.col("best_age").cast("int").alias("age"))


def running_max_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each record, the id's record with the largest age so far (earliest on ties)."""
    return _running_by(spark, base_dir, True)


def running_min_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each record, the id's record with the smallest age so far (earliest on ties)."""
    return _running_by(spark, base_dir, False)


def running_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """After each record, the id with the most records so far and its count."""
    led = run_ops.running_leader(_students(spark, base_dir).select("seq", "id"), "id")
    return led.select("seq", F.col("leader_id").cast("long"), F.col("leader_count").cast("long"))


def state_previous_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the age of the same id's previous record."""
    r = run_ops.previous_value(_students(spark, base_dir), "id", "age", out="prev_age")
    return r.select("seq", "id", "age", F.col("prev_age").cast("int"))


def state_value_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with all non-null ages of its id so far, in arrival order."""
    r = run_ops.values_so_far(_students(spark, base_dir), "id", "age", out="ages")
    return r.select("seq", "id", "ages")


def state_seen_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with an age, and ``mapState-<age>`` when the id sent that age before."""
    r = run_ops.seen_before(_students(spark, base_dir), "id", "age")
    stored = F.when(F.col("seen"), F.concat(F.lit("mapState-"), F.col("age").cast("string")))
    return r.select("seq", "id", "age", stored.alias("stored"))


def state_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with its id's sum of ages before and after it."""
    r = run_ops.sums_before_after(_students(spark, base_dir), "id", "age")
    return r.select("seq", "id", F.col("sum_before").cast("long"), F.col("sum_after").cast("long"))


def state_labelled_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with its id's running sum of ages behind a fixed label."""
    r = run_ops.running_agg(_students(spark, base_dir), "id", "age", "sum", "__s")
    text = F.concat(F.lit(STATE_LABEL), F.coalesce(F.col("__s").cast("long"), F.lit(0)).cast("string"))
    return r.select("seq", "id", text.alias("result"))
