"""Small tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from spoofscope.sources.tables import TRACKING_SCHEMA
from spoofscope.schema import MEASURES

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def tracking_rows(spark, rows):
    """Raw tracking rows from dicts; missing measures are '1' (made up for the test)."""
    out = []
    for i, r in enumerate(rows):
        rec = {"log_id": "L", "channel": "ch0", "time": 1000 * i, "PRN": "5", "spoofed": 0}
        rec.update({m: "1" for m in MEASURES})
        rec.update(r)
        rec.setdefault("ingest_ts", T0 + dt.timedelta(milliseconds=rec["time"] if rec["time"] is not None else 0, microseconds=i))
        out.append(tuple(rec.get(f.name) for f in TRACKING_SCHEMA.fields))
    return spark.createDataFrame(out, TRACKING_SCHEMA)


def series_values(spark, values, column="CN0"):
    """A one-channel log whose ``column`` takes ``values`` (None for an empty field)."""
    return tracking_rows(spark, [{column: None if v is None else repr(float(v))} for v in values])
