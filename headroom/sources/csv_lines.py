"""Raw collector CSV files, one row per text line (``file_name, line_no, value``).

Line 0 of every file is its header; any line equal to it is dropped wherever it
occurs.  Fields are split on commas with no quoting; trailing empty fields do
not count, lines with fewer than 8 fields are dropped silently and surplus
fields are ignored.  Lines whose numbers or date do not parse are bad: they are
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headroom.functions.parse import as_day, as_number, day_ok, number_ok
from headroom.session import written

FIELDS = ("cbu", "phub", "cmts", "macdomain", "ts", "capacity", "traffic", "extra")


HEADER_BYTES = 64 << 20


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``file_name, line_no, value`` rows with the text reader.

    Files are split into blocks as usual.  A block's lines are consecutive in
    one task, so a line's position is its block's offset (the running count of
    lines in the file's earlier blocks) plus its position inside the block.
    Lines split on ``\\n`` only, so a trailing carriage return stays part of the
    text.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_rid"), "value"))
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block")
    blocks = blocks.withColumn("_offset", F.sum("_n").over(earlier) - F.col("_n"))
    return raw.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("int").alias("line_no"), "value")


def scan(lines: DataFrame, broadcast_bytes: int = HEADER_BYTES) -> DataFrame:
    """Drop every line equal to its own file's line 0 (the header), wherever it occurs.

    The headers, one row per file, are read first and measured.  Up to
    ``broadcast_bytes`` of names and headers they are sent to the tasks, so no
    text is shuffled; beyond that, lines and headers are joined by file.
    """
    headers = lines.where(F.col("line_no") == 0).select(F.col("file_name").alias("_file"), F.col("value").alias("_header"))
    headers = written(headers, "headers")
    size = headers.agg(F.sum(F.octet_length("_file") + F.octet_length("_header"))).first()[0] or 0
    if size <= broadcast_bytes:
        headers = F.broadcast(headers)
    own = (F.col("file_name") == F.col("_file")) & (F.col("value") == F.col("_header"))
    return lines.join(headers, own, "left_anti").select("file_name", "line_no", "value")


def field_count(value: Column) -> Column:
    """Comma-separated fields once trailing empty fields are removed."""
    return F.size(F.split(F.regexp_replace(value, r",+\z", ""), ",", -1))


def field(value: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a comma-separated line, without regular expressions.

    When a line has at least ``i + 1`` fields after trailing empty ones are
    removed, removing them does not change fields ``0 .. i``.
    """
    return F.substring_index(F.substring_index(value, ",", i + 1), ",", -1)


def parse(lines: DataFrame) -> DataFrame:
    """Scanned lines with at least 8 fields, with numbers typed and ``reason`` null for good lines.

    ``reason`` is ``'bad_number'`` when capacity or traffic is not a finite
    double or extra not a float, else ``'bad_date'`` when ``ts`` does not start
    with a real ``M/d/yyyy`` date followed by the end or a space.
    """
    return parse_fields(scan(lines).where(field_count(F.col("value")) >= len(FIELDS)))


def parse_fields(lines: DataFrame) -> DataFrame:
    """Type the fields of lines that have all of them; see :func:`parse`."""
    fld = [field(F.col("value"), i) for i in range(8)]
    numbers_ok = number_ok(fld[5]) & number_ok(fld[6]) & number_ok(fld[7], "float")
    reason = (F.when(~numbers_ok, F.lit("bad_number"))
              .when(~day_ok(fld[4]), F.lit("bad_date")))
    return lines.select(
        "file_name", "line_no", "value",
        *[fld[i].alias(name) for i, name in enumerate(FIELDS[:5])],
        as_number(fld[5]).alias("capacity"),
        as_number(fld[6]).alias("traffic"),
        as_number(fld[7], "float").alias("extra"),
        reason.alias("reason"),
    )


def typed(parsed: DataFrame) -> DataFrame:
    """Add ``day`` to good parsed lines (its date is known to be real there)."""
    return parsed.withColumn("day", as_day(F.col("ts")))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed telemetry rows of the good lines."""
    return typed(parsed.where(F.col("reason").isNull())).select(
        "file_name", "line_no", "cbu", "phub", "cmts", "macdomain", "ts", "day",
        "capacity", "traffic", "extra")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: ``file_name, line_no, value, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason")


def ingest(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed table to ``out_dir/telemetry`` and bad lines to ``out_dir/quarantine``.

    A rerun replaces both outputs, so nothing is ever appended twice.  The
    parsed lines are kept in the shared folder meanwhile, so the text is parsed
    a single time.
    """
    out = out_dir.rstrip("/")
    parsed = written(parse(lines), "parsed-lines")
    good_rows(parsed).write.mode("overwrite").parquet(f"{out}/telemetry")
    bad_lines(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return f"{out}/telemetry", f"{out}/quarantine"


def load_strict(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load files without a header line; a single bad line refuses its whole file.

    ``lines`` are all data.  Lines with fewer than 8 fields are skipped.  The good
    lines of files without a bad one are written to ``out_dir/telemetry``, which a
    rerun replaces.  Returns a row per file: ``file_name, status`` (``'loaded'`` or
    ``'refused'``), ``n_lines, n_short, n_bad, first_bad_line, n_loaded``.
    """
    short = field_count(F.col("value")) < len(FIELDS)
    parsed = written(parse_fields(lines).withColumn("short", short), "parsed-lines")
    bad = ~F.col("short") & F.col("reason").isNotNull()
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    files = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), count(F.col("short")).alias("n_short"), count(bad).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
    files = written(files, "file-report")
    good = parsed.where(~F.col("short")).join(files.where("n_bad > 0"), "file_name", "left_anti")
    good_rows(good).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/telemetry")
    loaded = F.col("n_bad") == 0
    return files.select(
        "file_name", F.when(loaded, "loaded").otherwise("refused").alias("status"), "n_lines", "n_short", "n_bad",
        "first_bad_line", F.when(loaded, F.col("n_lines") - F.col("n_short")).otherwise(0).alias("n_loaded"))
