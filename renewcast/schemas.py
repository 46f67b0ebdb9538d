"""Declared schemas of the membership exports.

Every export is read with its schema rather than inferred, so a file with a
drifting column type fails loudly instead of silently changing results.
All timestamps are zone-less (``TIMESTAMP_NTZ``).
"""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CONTRACTS = _struct(
    ("contract_no", S), ("customer_id", L), ("plan", S), ("member_kind", S),
    ("contract_type", S), ("status", S), ("status_detail", S), ("sale_ts", TS),
    ("start_ts", TS), ("end_ts", TS), ("amount", D), ("birth_ts", TS), ("gender", S),
    ("lead_source", S), ("salesperson", S), ("payment_method", S))

CUSTOMERS = _struct(
    ("customer_id", L), ("marital_status", S), ("birth_ts", TS), ("lead_source", S),
    ("registered_ts", TS), ("city", S))

CANCELLATIONS = _struct(
    ("contract_no", S), ("cancel_reason", S), ("cancel_ts", TS), ("note", S))

VISITS = _struct(
    ("customer_id", L), ("membership", S), ("entry_ts", TS), ("exit_ts", TS),
    ("entry_clock", S), ("exit_clock", S), ("venue", S), ("entry_device", S),
    ("late_exit_minutes", I), ("source_file", S))

ACTIVITIES = _struct(
    ("customer_id", L), ("call_ts", TS), ("agent", S), ("outcome", S), ("note", S),
    ("source_file", S))

RECENT_CONTRACTS = _struct(
    ("contract_no", S), ("customer_id", L), ("plan", S), ("contract_type", S),
    ("status", S), ("start_date", S), ("end_date", S))

PRICE_INDEX = _struct(("year", S), *[(f"m{m:02d}", D) for m in range(1, 13)], ("extra", S))

SCORECARD = _struct(("feature", S), ("level", S), ("coefficient", D))

EXPORTS = {
    "contracts": CONTRACTS,
    "customers": CUSTOMERS,
    "cancellations": CANCELLATIONS,
    "visits": VISITS,
    "activities": ACTIVITIES,
    "recent_contracts": RECENT_CONTRACTS,
    "price_index": PRICE_INDEX,
    "scorecard": SCORECARD,
}

# Columns that identify one gate visit: every column except the file it came in.
VISIT_IDENTITY = [f.name for f in VISITS.fields if f.name != "source_file"]
