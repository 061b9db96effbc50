"""Scoring requests: JSON parsing, validation, defaults and scoring.

Each request body is one JSON object describing a transaction and any of its
precomputed features. Bodies are parsed once into Spark's semi-structured
``variant`` type; every check and default is a column expression over it,
so validation runs in generated code across the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import finite_or_zero
from riskloom.operators.rules import score_rows
from riskloom.schemas import FEATURE_COLUMNS

# Request fields that are precomputed features, with their defaults when a
# field is absent or null (None keeps null). Integer fields reject fractions.
INT_FEATURES = ("hour", "day_of_week", "is_weekend", "is_night", "impossible_travel",
                "is_high_risk_merchant", "cust_merch_freq", "is_new_merchant", "is_rapid_succession")
FLOAT_FEATURES = ("txn_count_1h", "txn_amount_sum_1h", "txn_count_6h", "txn_amount_sum_6h",
                  "txn_count_24h", "txn_amount_sum_24h", "amount_zscore", "amount_ratio_to_mean",
                  "amount_zscore_merchant", "geo_distance_km", "travel_speed_kmh", "mins_since_last_txn")
# Request-model defaults for absent or null fields.
FIELD_DEFAULTS = {
    "merchant_id": "MERCH_001",
    "merchant_category": "general",
    "hour": None,
    "day_of_week": None,
    "amount_ratio_to_mean": 1.0,
    "cust_merch_freq": 1,
    "mins_since_last_txn": 9999.0,
}
REQUEST_FEATURE_ORDER = (
    "hour", "day_of_week", "is_weekend", "is_night",
    "txn_count_1h", "txn_amount_sum_1h", "txn_count_6h", "txn_amount_sum_6h",
    "txn_count_24h", "txn_amount_sum_24h", "amount_zscore", "amount_ratio_to_mean",
    "amount_zscore_merchant", "geo_distance_km", "travel_speed_kmh", "impossible_travel",
    "is_high_risk_merchant", "cust_merch_freq", "is_new_merchant", "mins_since_last_txn",
    "is_rapid_succession",
)

# A bare NaN token is valid in request bodies but not in strict JSON: it is
# rewritten to this string before parsing and read back as a NaN number.
_NAN_MARK = "__bare_nan_token__"
# Only complete strings may follow the token, else it stands inside one.
_NAN_TOKEN = r'(?<=[:\[,])(\s*)NaN(?=\s*[,}\]](?:[^"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+$)'
# Follows each body in the array it is parsed in, which shows that the body was one value and nothing more.
_END_MARK = "__end_of_body__"
_NUMERIC_TEXT = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def parse_body(body: Column) -> Column:
    """Body text to a variant; null when it is not one valid JSON value, or when text follows that value.

    Of a repeated key the last value counts, if the session allows such keys (see ``validate``).
    """
    # Few bodies hold the token, and the pattern reads each to its end.
    marked = F.when(body.contains("NaN"), F.regexp_replace(body, _NAN_TOKEN, f'$1"{_NAN_MARK}"')).otherwise(body)
    parsed = F.try_parse_json(F.concat(F.lit("["), marked, F.lit(f',"{_END_MARK}"]')))
    return F.when(F.try_variant_get(parsed, "$[1]", "string") == _END_MARK, F.try_variant_get(parsed, "$[0]", "variant"))


_FIELDS = ("transaction_id", "customer_id", "amount", "merchant_id", "merchant_category") + REQUEST_FEATURE_ORDER


def _field_columns(v: Column) -> list:
    """Per body field: its JSON type name, text and numeric value, as plain columns.

    The object is cast once to a struct of variants (one lookup per row), and
    each small field variant is then inspected on its own.
    """
    shape = "struct<" + ", ".join(f"{n}: variant" for n in _FIELDS) + ">"
    obj = F.try_variant_get(v, "$", shape)
    cols = []
    for name in _FIELDS:
        raw = obj.getField(name)
        cols += [F.schema_of_variant(raw).alias(f"_t_{name}"),
                 F.try_variant_get(raw, "$", "string").alias(f"_s_{name}"),
                 F.try_variant_get(raw, "$", "double").alias(f"_d_{name}")]
    return cols


class _Field:
    """Checks on one body field, over the columns made by ``_field_columns``."""

    def __init__(self, name: str):
        self.type = F.col(f"_t_{name}")
        self.text = F.col(f"_s_{name}")
        self.value = F.col(f"_d_{name}")

    @property
    def absent_or_null(self) -> Column:
        return self.type.isNull() | (self.type == "VOID")

    @property
    def is_nan_token(self) -> Column:
        return F.coalesce((self.type == "STRING") & (self.text == _NAN_MARK), F.lit(False))

    @property
    def is_string(self) -> Column:
        return F.coalesce((self.type == "STRING") & (self.text != _NAN_MARK), F.lit(False))

    @property
    def is_number(self) -> Column:
        return F.coalesce(self.type.rlike(_NUMBER_TYPES), F.lit(False)) | self.is_nan_token

    @property
    def number(self) -> Column:
        """Numeric value (NaN for a NaN token), null otherwise."""
        return F.when(self.is_nan_token, F.lit(float("nan"))).when(self.is_number, self.value)


def validate(requests: DataFrame) -> DataFrame:
    """Add ``transaction_id``, ``reason``, ``valid`` and the parsed field columns.

    Checks in order, the first failure is the reason: malformed,
    missing_transaction_id, missing_customer_id, missing_amount, bad_amount,
    bad_field. Unknown fields are ignored, and of a repeated key the last value
    counts; the session's setting for such keys is turned on for that.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parse once per row, then split the fields out.
    parsed = requests.select("*", parse_body(F.col("body")).alias("_v"))
    df = parsed.select("*", F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_obj"),
                       *_field_columns(F.col("_v"))).drop("_v")
    tid, cid, amt = _Field("transaction_id"), _Field("customer_id"), _Field("amount")
    is_object = F.col("_obj")
    amount_value = F.when(amt.is_number, amt.number).when(
        amt.is_string & amt.text.rlike(_NUMERIC_TEXT), F.trim(amt.text).cast("double"))
    bad_amount = amount_value.isNull() | F.isnan(amount_value) | (amount_value <= 0)

    bad_field = F.lit(False)
    for name in ("merchant_id", "merchant_category"):
        f = _Field(name)
        bad_field = bad_field | (~f.absent_or_null & ~f.is_string)
    for name in REQUEST_FEATURE_ORDER:
        f = _Field(name)
        wrong = ~f.absent_or_null & ~f.is_number
        if name in INT_FEATURES:
            x = f.number
            wrong = wrong | (~f.absent_or_null & f.is_number & (F.isnan(x) | (x != F.floor(x))))
        bad_field = bad_field | F.coalesce(wrong, F.lit(False))

    reason = (F.when(~is_object, F.lit("malformed"))
               .when(tid.absent_or_null | ~tid.is_string, F.lit("missing_transaction_id"))
               .when(cid.absent_or_null | ~cid.is_string, F.lit("missing_customer_id"))
               .when(amt.absent_or_null, F.lit("missing_amount"))
               .when(bad_amount, F.lit("bad_amount"))
               .when(bad_field, F.lit("bad_field")))
    # A non-deterministic column (the partition id) makes this projection a
    # barrier for filters that reference it; see with_defaults.
    return (df.withColumn("_amount", amount_value)
              .select("*", F.when(is_object & tid.is_string, tid.text).alias("transaction_id"),
                      reason.alias("reason"), F.spark_partition_id().alias("_pid2"))
              .withColumn("valid", F.col("reason").isNull()))


def validation_report(requests: DataFrame) -> DataFrame:
    """arrival_id, transaction_id, valid, reason for every request."""
    return validate(requests).select("arrival_id", "transaction_id", "valid", "reason")


def rows_where_valid(validated: DataFrame, valid: bool = True) -> DataFrame:
    """Valid (or rejected) rows of ``validate``'s output.

    The condition references the partition-id column, which keeps the filter
    above the projection that computes `valid`; otherwise the optimizer
    pushes it into the scan and repeats every check inside the filter.
    """
    flag = F.col("valid") if valid else ~F.col("valid")
    return validated.where(flag & (F.col("_pid2") >= 0))


def quarantine(requests: DataFrame) -> DataFrame:
    """Rejected requests with their reason, body kept for inspection."""
    return rejected(validate(requests))


def rejected(validated: DataFrame) -> DataFrame:
    return (rows_where_valid(validated, valid=False)
            .select("arrival_id", "received_at", "body", "transaction_id", "reason"))


def quarantine_summary(requests: DataFrame) -> DataFrame:
    """Per rejection reason: rejected requests and their share of all requests in %."""
    v = validate(requests)
    total = requests.count()
    return (rows_where_valid(v, valid=False).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
             .withColumn("rejected_pct", F.col("rejected") * 100.0 / F.lit(max(total, 1))))


def with_defaults(validated: DataFrame, keep: tuple = ()) -> DataFrame:
    """Valid requests as typed rows; absent, null or oversized integer fields take their defaults.

    ``keep`` names further columns of the requests to carry along.
    """
    cols = [F.col("arrival_id"), F.col("transaction_id"), F.col("_s_customer_id").alias("customer_id")]
    for name in ("merchant_id", "merchant_category"):
        f = _Field(name)
        cols.append(F.when(f.absent_or_null, F.lit(FIELD_DEFAULTS[name])).otherwise(f.text).alias(name))
    cols.insert(4, F.col("_amount").alias("amount"))
    for name in REQUEST_FEATURE_ORDER:
        f = _Field(name)
        default = FIELD_DEFAULTS.get(name, 0)
        typ = "int" if name in INT_FEATURES else "double"
        cols.append(F.when(f.absent_or_null, F.lit(default).cast(typ)).otherwise(F.coalesce(f.number.try_cast(typ), F.lit(default).cast(typ))).alias(name))
    return rows_where_valid(validated).select(*keep, *cols)


def request_defaults(requests: DataFrame) -> DataFrame:
    """Valid requests with defaults filled (see ``with_defaults``)."""
    return with_defaults(validate(requests))


def scrubbed(defaulted: DataFrame) -> DataFrame:
    """The 22 model inputs with null, NaN and +/-inf set to 0 (same names)."""
    keep = [c for c in defaulted.columns if c not in FEATURE_COLUMNS]
    return defaulted.select(*keep, *[finite_or_zero(c).alias(c) for c in FEATURE_COLUMNS])


def scrub_vectors(defaulted: DataFrame) -> DataFrame:
    """arrival_id and the 22 scrubbed inputs as an array, model order."""
    return defaulted.select("arrival_id",
                            F.array(*[finite_or_zero(c) for c in FEATURE_COLUMNS]).alias("features"))


def first_arrivals(defaulted: DataFrame) -> DataFrame:
    """One request per transaction_id: its first arrival; later retries dropped.

    A grouped minimum over a struct led by arrival_id: retries of a hot id
    combine map-side.
    """
    payload = [c for c in defaulted.columns if c not in ("transaction_id", "arrival_id")]
    first = F.min(F.struct("arrival_id", *payload)).alias("_first")
    return (defaulted.groupBy("transaction_id").agg(first)
                     .select("transaction_id", "_first.*"))


DECISION_OUTPUT = ("transaction_id", "arrival_id", "risk_score", "decision", "xgb_probability",
                   "anomaly_score", "rule_flags")


def score_requests(requests: DataFrame) -> DataFrame:
    """One decision per valid transaction_id (first arrival), stand-in model."""
    return score_validated(validate(requests))


def score_validated(validated: DataFrame) -> DataFrame:
    """Decisions from ``validate``'s output: first valid arrival per transaction_id."""
    rows = first_arrivals(with_defaults(validated))
    return score_rows(scrubbed(rows)).select(*DECISION_OUTPUT)
