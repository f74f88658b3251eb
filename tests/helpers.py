"""Small telemetry tables built inside tests; every row is made up for the test."""

import datetime as dt

TELEMETRY_SCHEMA = ("sample_id bigint, cbu string, phub string, cmts string, macdomain string, "
                    "ts timestamp_ntz, capacity double, traffic double, extra float, ingest_ts timestamp_ntz")

KEY = ("QX41", "cm12.wexl", "DOM 8")


def ts(day, hour=0):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=day, hours=hour)


def telemetry(spark, rows):
    """Rows of ``(sample_id, key, day, hour, capacity, traffic)``; ingest one hour after polling."""
    data = [(sid, "NB1", *key, ts(day, hour), cap, traffic, 0.5, ts(day, hour + 1))
            for sid, key, day, hour, cap, traffic in rows]
    return spark.createDataFrame(data, TELEMETRY_SCHEMA)


def series_rows(values, key=KEY, start_id=1, capacity=100.0):
    """One sample per day with the given traffic values."""
    return [(start_id + i, key, i, 12, capacity, float(v)) for i, v in enumerate(values)]
