"""Row-level operators: parsing, tokenising, filtering, routing and rendering.

Each is a narrow transformation (no shuffle) built from Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_point_length, or_null_text, space_tokens, strip_control
from ..functions.time import epoch_ms

# Error codes of the click-log parser.
TOO_FEW_FIELDS = "too_few_fields"
BAD_MILLIS = "bad_millis"

# Epoch milliseconds whose microseconds still fit a 64-bit timestamp.
_MAX_TS_MILLIS = (2**63 - 1) // 1000


def parse_click_log(lines: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ("seq",), strict: bool = False) -> DataFrame:
    """Parse ``user url millis`` lines into click events.

    A line is split at every single space (trailing empty fields dropped);
    fewer than three fields is ``too_few_fields``. The first three fields are
    trimmed of control characters and spaces; the third must be an optional
    sign and ASCII digits fitting a signed 64-bit integer, read as epoch
    milliseconds, else ``bad_millis``. Extra fields are ignored. Failed rows
    keep their place with null values and an ``error``; ``strict=True`` makes a
    failed row raise instead.

    Returns ``keep`` columns plus ``user_name, url, ts, error``.
    """
    fields = space_tokens(F.col(line_col))
    f1 = strip_control(F.get(fields, 0))
    f2 = strip_control(F.get(fields, 1))
    f3 = strip_control(F.get(fields, 2))
    digits = f3.rlike("^[+-]?[0-9]+$")
    millis = F.when(digits, f3.try_cast("decimal(38,0)"))
    fits = millis.between(-_MAX_TS_MILLIS, _MAX_TS_MILLIS)
    n = F.size(fields)
    error = (F.when(n < 3, F.lit(TOO_FEW_FIELDS))
              .when(millis.isNull() | ~fits, F.lit(BAD_MILLIS)))
    staged = lines.select(*keep, f1.alias("__u"), f2.alias("__r"),
                          F.when(fits, millis.cast("long")).alias("__ms"),
                          error.alias("error"))
    ok = F.col("error").isNull()
    out = staged.select(
        *keep,
        F.when(ok, F.col("__u")).alias("user_name"),
        F.when(ok, F.col("__r")).alias("url"),
        F.when(ok, F.timestamp_millis(F.col("__ms"))).alias("ts"),
        "error")
    if strict:
        out = out.withColumn(
            "error",
            F.when(F.col("error").isNotNull(),
                   F.raise_error(F.concat(F.lit("unparseable click log line: "), F.col("error"))))
            .otherwise(F.col("error")))
    return out


def tokens(lines: DataFrame, value_col: str = "value",
           keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per space-separated token: ``keep`` columns, ``pos`` (from 0), ``word``."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col(value_col))).alias("pos", "word"))


def word_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences per distinct token (exact comparison): ``word, n``."""
    return (tokens(lines, value_col, keep=())
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def longer_than(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose text has more than ``n`` Unicode code points."""
    return df.where(code_point_length(F.col(col)) > n)


def route(df: DataFrame, col: str, routes: dict[str, str], default: str = "main",
          out: str = "route") -> DataFrame:
    """Tag each row with the first route whose value equals ``col`` exactly."""
    expr: Column | None = None
    for name, value in routes.items():
        cond = F.col(col) == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)


def join_fields(df: DataFrame, cols: list[str], sep: str, out: str = "text") -> DataFrame:
    """Fields as text joined by ``sep``; a null field is written ``null``."""
    return df.withColumn(out, F.concat_ws(sep, *[or_null_text(c) for c in cols]))


def fields_to_rows(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per field: ``keep`` columns, ``pos`` and the field as text."""
    arr = F.array(*[or_null_text(c) for c in cols])
    return df.select(*keep, F.posexplode(arr).alias("pos", "value"))


def event_time_or_arrival(df: DataFrame, ts: str = "ts", arrival: str = "arrival_ts") -> DataFrame:
    """``event_ts``: the event time, or the arrival time when there is none."""
    return df.withColumns({
        "event_ts": F.coalesce(F.col(ts), F.col(arrival)),
        "from_arrival": F.col(ts).isNull(),
    })


def hour_bucket(ts: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` of the UTC hour, or ``none`` without a time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(c, "yyyy-MM-dd--HH"), F.lit("none"))
