"""Bar CSV files: parsing saved exports line by line, and writing bars as CSV.

Saved exports are messy (byte-order marks, ``\\r`` line ends, repeated
headers, truncated lines, text inside numbers, mixed timestamp styles), so
the lines are read as text with a declared schema and parsed with built-in
string expressions.  Each line is judged on its own, which keeps the parse a
narrow, shuffle-free projection; bad lines are kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schema

HEADER = "symbol,timestamp,open,high,low,close,volume,trade_count,vwap"
NUMBER_FIELDS = ["open", "high", "low", "close", "volume", "trade_count", "vwap"]

# An optional sign, digits, an optional point with optional digits, an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Date and time joined by a space or 'T', optional fraction, then 'Z', an offset or nothing.
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of saved CSV files as a table (``file_name``, ``line_no``, ``line``)."""
    return spark.read.schema(schema.CSV_LINES).parquet(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV files as lines with their file name and 1-based line number.

    Files are read in splits like any text input, so a large file is spread
    over many tasks.  A line's number is the count of lines in the earlier
    splits of its file plus its place in its own split.  The place comes from
    the scan order: ``monotonically_increasing_id`` rises by one per row within
    a task, and a split's rows are read in one run, so the place is the row's id
    minus the split's first id.  The per-split counts are one row per split,
    joined back on (file, split start).  Only ``\\n`` ends a line, as in the
    lines table; a trailing ``\\r`` is left for the parser.  Compressed files
    that cannot be split are read one per task."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    lines = raw.join(splits, ["file_name", "_block"])
    line_no = F.col("_offset") + (F.col("_row") - F.col("_first")) + 1
    return lines.select("file_name", line_no.cast("int").alias("line_no"), "line")


def _number(field: Column) -> tuple[Column, Column]:
    """(value, ok): empty and 'nan' in any case read as NULL; other text must match the pattern."""
    is_null = (field == "") | (F.lower(field) == "nan")
    ok = is_null | field.rlike(NUMBER_PATTERN)
    return F.when(~is_null & ok, field.cast("double")), ok


def _timestamp(field: Column) -> Column:
    """UTC instant of the text, NULL when it does not parse (impossible dates included)."""
    date = F.regexp_extract(field, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(field, TIMESTAMP_PATTERN, 2)
    frac = F.regexp_extract(field, TIMESTAMP_PATTERN, 3)
    zone = F.regexp_extract(field, TIMESTAMP_PATTERN, 4)
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    micros = F.rpad(F.when(frac == "", F.lit(".")).otherwise(frac), 7, "0")
    text = F.concat(date, F.lit(" "), clock, micros, offset)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(field.rlike(TIMESTAMP_PATTERN), parsed)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Judge every line.  Adds ``kind`` ('good', 'bad', 'blank', 'header'),
    ``reason`` for bad lines, and the typed bar columns for good ones."""
    line = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\r\z", "")
    df = lines.withColumn("_line", line)
    fields = F.split(F.col("_line"), ",", -1)
    df = df.withColumn("_f", F.transform(fields, lambda x: F.trim(x)))
    n_fields = F.size("_f")
    sym = F.col("_f")[0]
    ts_text = F.get("_f", F.lit(1))
    values = {}
    oks = []
    for i, name in enumerate(NUMBER_FIELDS, start=2):
        v, ok = _number(F.when(n_fields > i, F.col("_f")[i]).otherwise(F.lit("")))
        values[name] = v
        oks.append((name, ok))
    df = df.withColumns({"_ts": _timestamp(ts_text), **{f"_{k}": v for k, v in values.items()}})
    num_bad = None
    for name, ok in oks:
        cond = F.when(~ok, F.lit(f"bad number in {name}"))
        num_bad = cond if num_bad is None else F.coalesce(num_bad, cond)
    reason = (
        F.when(n_fields != 9, F.concat(F.lit("expected 9 fields, got "), n_fields.cast("string")))
        .when(sym == "", F.lit("empty symbol"))
        .when(F.col("_ts").isNull(), F.lit("bad timestamp"))
        .otherwise(
            F.coalesce(num_bad, F.when(F.col("_volume") < 0, F.lit("negative volume")))
        )
    )
    kind = (
        F.when(F.trim(F.col("_line")) == "", F.lit("blank"))
        .when(F.col("_line") == HEADER, F.lit("header"))
        .when(reason.isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return df.withColumns({"kind": kind, "reason": F.when(kind == "bad", reason)})


def good_bars(parsed: DataFrame) -> DataFrame:
    """Typed bars of the good lines, keyed by ``(file_name, line_no)``; symbols upper-cased."""
    return parsed.where(F.col("kind") == "good").select(
        "file_name",
        "line_no",
        F.upper(F.col("_f")[0]).alias("symbol"),
        F.col("_ts").alias("timestamp"),
        *[F.col(f"_{n}").alias(n) for n in NUMBER_FIELDS],
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every bad line with its file, line number, text and reason."""
    return parsed.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Bars as CSV with a header and no index column; NULL as an empty field.

    Timestamps carry their zone offset and doubles are written in Java's
    shortest round-tripping form, so reading back is exact."""
    (
        bars.write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", "")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bar CSV files with the declared bars schema (no inference)."""
    return (
        spark.read.schema(schema.BARS)
        .option("header", "true")
        .option("nullValue", "")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
