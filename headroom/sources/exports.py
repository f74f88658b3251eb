"""Exported daily series files, one row per text line (``path, line_no, value``).

A path is ``ROOT/cbu/phub/cmts/macdomain/_actual/part-N``: the root is its
first two segments, the next three are ``cbu``, ``phub`` and ``cmts``, and the
MAC domain is everything up to ``/_actual/`` (it may contain ``/``).  A line is
``date,value``, split at its first comma.  Lines with no comma, an impossible
``M/d/yyyy`` date or a value that is not a finite number are quarantined with a
reason; every other line loads, repeated lines included, nothing sorted or
de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.parse import as_day, as_number, day_ok, number_ok
from headroom.session import written

PATH_PATTERN = r"^([^/]*/[^/]*)/([^/]*)/([^/]*)/([^/]*)/(.*?)/_actual/[^/]*$"
PATH_PARTS = ("root", "cbu", "phub", "cmts", "macdomain")


def parse(exports: DataFrame) -> DataFrame:
    """Exported lines with path parts, typed value and ``reason`` (null when good)."""
    comma = F.instr("value", ",")
    date_text = F.substring_index("value", ",", 1)
    rest = F.expr("substring(value, instr(value, ',') + 1)")
    reason = (F.when(comma == 0, F.lit("bad_format"))
              .when(~day_ok(date_text, whole=True), F.lit("bad_date"))
              .when(~number_ok(rest), F.lit("bad_value")))
    return exports.select(
        "path", "line_no", "value",
        *[F.regexp_extract("path", PATH_PATTERN, i + 1).alias(name) for i, name in enumerate(PATH_PARTS)],
        date_text.alias("_date_text"),
        as_number(rest).alias("number"),
        reason.alias("reason"),
    )


def loaded(parsed: DataFrame) -> DataFrame:
    """Good lines: ``path, line_no, root, cbu, phub, cmts, macdomain, date, value``."""
    return parsed.where(F.col("reason").isNull()).select(
        "path", "line_no", *PATH_PARTS, as_day(F.col("_date_text")).alias("date"),
        F.col("number").alias("value"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: ``path, line_no, value, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")


def load(exports: DataFrame) -> DataFrame:
    """The good lines of exported files; see :func:`loaded`."""
    return loaded(parse(exports))


def errors(exports: DataFrame) -> DataFrame:
    """The lines of exported files that can't be loaded; see :func:`rejected`."""
    return rejected(parse(exports))


def ingest(exports: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write loaded lines to ``out_dir/series`` and rejected ones to ``out_dir/quarantine``.

    The parsed lines are kept in the shared folder meanwhile, so they are parsed
    once; a rerun replaces both outputs.
    """
    out = out_dir.rstrip("/")
    parsed = written(parse(exports), "parsed-exports")
    loaded(parsed).write.mode("overwrite").parquet(f"{out}/series")
    rejected(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    return f"{out}/series", f"{out}/quarantine"
