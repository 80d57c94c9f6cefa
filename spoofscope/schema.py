"""Column names of the receiver tables and the derived feature tables."""

from __future__ import annotations

# The twelve numeric measures a receiver writes per channel and epoch, in file order.
MEASURES = (
    "Carrier_Doppler_hz",
    "Pseudorange_m",
    "RX_time",
    "TOW",
    "Carrier_phase",
    "EC",
    "LC",
    "PC",
    "PIP",
    "PQP",
    "TCD",
    "CN0",
)

# Measures that arrive as text and are parsed into doubles (the satellite number too).
TEXT_NUMERIC = ("PRN", *MEASURES)

# A row whose Doppler or pseudorange is not a number is corrupt and dropped.
REQUIRED = ("Carrier_Doppler_hz", "Pseudorange_m")

# Absolute clocks are left out of epoch roll-ups.
CLOCKS = ("RX_time", "TOW")

# Measures rolled up per epoch: all measures but the absolute clocks, in file order.
ROLLUP_MEASURES = tuple(m for m in MEASURES if m not in CLOCKS)

SERIES_KEYS = ("log_id", "channel")
# Rows are ordered by epoch, then arrival; rows equal in both (copies that differ
# in a field) are ordered by their parsed fields, NULL first, so that every
# run gives the same series.
SERIES_ORDER = ("time", "ingest_ts", "PRN", *MEASURES)
EPOCH_KEYS = ("log_id", "time")

# Typed tracking row, as the ingest step writes it.
TYPED_COLUMNS = ("log_id", "time", "channel", "PRN", *MEASURES, "spoofed", "ingest_ts")


def quoted(column: str) -> str:
    """A column name as Spark takes it literally, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"
