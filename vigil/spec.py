"""The frozen feature specification and the schemas of the stored tables.

Training and scoring both read their slot order from here, so the order
of the feature vector cannot drift between them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Date parts: passed through as numbers (slots 0-2).
DATE_PARTS = ("iyear", "imonth", "iday")
# Casualty measures in slot order (slots 3-8).
MEASURES = ("nkill", "nkillus", "nkillter", "nwound", "nwoundus", "nwoundte")
# Measures stored as free text in the exports.
TEXT_MEASURES = ("nkill", "nwound")
# Measures stored as doubles in the exports.
NUMBER_MEASURES = ("nkillus", "nkillter", "nwoundus", "nwoundte")
# Categorical features in slot order (slots 9-15).
CATEGORICALS = (
    "country_txt",
    "region_txt",
    "provstate",
    "city",
    "targtype1_txt",
    "natlty1_txt",
    "weaptype1_txt",
)
LABEL = "attacktype1_txt"

# All 16 slots of the feature vector, in order.
SLOTS = DATE_PARTS + MEASURES + CATEGORICALS
# The 16 fields a scoring request must carry, in the order errors are listed.
REQUEST_FIELDS = SLOTS
# Request fields that must parse as 32-bit integers.
INTEGER_FIELDS = DATE_PARTS + MEASURES
# Columns that get a vocabulary: the categoricals and the label.
VOCAB_COLUMNS = CATEGORICALS + (LABEL,)

# Value that replaces missing text.
UNKNOWN = "Unknown"
# Seed of the random and keyed splits.
SPLIT_SEED = 42
# Share of rows that train.
TRAIN_FRACTION = 0.8


def _fields(*pairs):
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


_INCIDENT_CORE = _fields(
    ("incident_id", T.LongType()),
    ("iyear", T.IntegerType()),
    ("imonth", T.IntegerType()),
    ("iday", T.IntegerType()),
    ("country_txt", T.StringType()),
    ("region_txt", T.StringType()),
    ("provstate", T.StringType()),
    ("city", T.StringType()),
    ("targtype1_txt", T.StringType()),
    ("natlty1_txt", T.StringType()),
    ("weaptype1_txt", T.StringType()),
    ("nkill", T.StringType()),
    ("nkillus", T.DoubleType()),
    ("nkillter", T.DoubleType()),
    ("nwound", T.StringType()),
    ("nwoundus", T.DoubleType()),
    ("nwoundte", T.DoubleType()),
    ("attacktype1_txt", T.StringType()),
)

# The training export: one row per incident report.
INCIDENT_REPORTS = T.StructType(
    _INCIDENT_CORE + _fields(("dbsource", T.StringType()), ("summary", T.StringType()))
)
# The labeled feed that arrives in hourly drop files.
INCIDENT_FEED = T.StructType(
    _INCIDENT_CORE
    + _fields(("received_at", T.TimestampType()), ("batch_file", T.StringType()))
)
# Scoring requests: every feature field is text as typed.
SCORE_REQUESTS = T.StructType(
    _fields(
        ("request_id", T.LongType()),
        ("received_at", T.TimestampType()),
        ("channel", T.StringType()),
    )
    + _fields(*[(name, T.StringType()) for name in REQUEST_FIELDS])
)
# Attack types established after a request was scored; a later finding replaces an earlier one.
REQUEST_OUTCOMES = T.StructType(
    _fields(("request_id", T.LongType()), ("confirmed_at", T.TimestampType()), (LABEL, T.StringType()))
)
# A saved vocabulary entry: (feature, value) -> idx.
MODEL_VOCAB = T.StructType(
    _fields(("feature", T.StringType()), ("value", T.StringType()), ("idx", T.IntegerType()))
)
# A saved scaler entry: the divisor of one slot.
MODEL_SCALER = T.StructType(
    _fields(("slot", T.IntegerType()), ("feature", T.StringType()), ("std", T.DoubleType()))
)
# A saved classifier row: one class and its linear weights.
MODEL_COEFS = T.StructType(
    _fields(
        ("class_idx", T.IntegerType()),
        ("attack_label", T.StringType()),
        ("intercept", T.DoubleType()),
        ("coefs", T.ArrayType(T.DoubleType(), True)),
    )
)

SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "incident_feed": INCIDENT_FEED,
    "score_requests": SCORE_REQUESTS,
    "request_outcomes": REQUEST_OUTCOMES,
    "model_vocab": MODEL_VOCAB,
    "model_scaler": MODEL_SCALER,
    "model_coefs": MODEL_COEFS,
}
