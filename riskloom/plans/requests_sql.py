"""Reference SQL (DuckDB dialect) for the request jobs, used by the tests.

Built from the same field lists as the Spark job: DuckDB's JSON functions
give each body field's type, text and numeric value, and the checks follow.
"""

from riskloom.operators.requests import FIELD_DEFAULTS, INT_FEATURES, REQUEST_FEATURE_ORDER
from riskloom.schemas import FEATURE_COLUMNS

_FIELDS = ("transaction_id", "customer_id", "amount", "merchant_id", "merchant_category") + REQUEST_FEATURE_ORDER
_MARK = "__bare_nan_token__"


def _kind(f):
    t, s = f"json_type(b, '$.{f}')", f"json_extract_string(b, '$.{f}')"
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 'null' "
            f"WHEN {t} = 'VARCHAR' AND {s} = '{_MARK}' THEN 'number' "
            f"WHEN {t} = 'VARCHAR' THEN 'string' "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END")


def _num(f):
    t, s = f"json_type(b, '$.{f}')", f"json_extract_string(b, '$.{f}')"
    return (f"CASE WHEN {t} = 'VARCHAR' AND {s} = '{_MARK}' THEN 'NaN'::DOUBLE "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract(b, '$.{f}') AS DOUBLE) END")


def _bad_field():
    parts = [f"k_{f} NOT IN ('null', 'string')" for f in ("merchant_id", "merchant_category")]
    for f in REQUEST_FEATURE_ORDER:
        p = f"k_{f} NOT IN ('null', 'number')"
        if f in INT_FEATURES:
            p = f"({p} OR coalesce(isnan(n_{f}) OR n_{f} <> floor(n_{f}), false))"
        parts.append(p)
    return " OR ".join(parts)


_PARSED = (
    "WITH r AS (SELECT arrival_id, received_at, "
    "regexp_replace(body, '([:\\[,])(\\s*)NaN(\\s*[,}\\]])', '\\1\\2\"" + _MARK + "\"\\3', 'g') AS b "
    "FROM risk_requests),\n"
    "g AS (SELECT arrival_id, received_at, coalesce(json_valid(b), false) AS ok, "
    "CASE WHEN coalesce(json_valid(b), false) THEN b ELSE '{}' END AS b FROM r),\n"
    "f AS (SELECT arrival_id, received_at, b, ok AND json_type(b) = 'OBJECT' AS obj,\n  "
    + ",\n  ".join(f"{_kind(x)} AS k_{x}, {_num(x)} AS n_{x}, json_extract_string(b, '$.{x}') AS s_{x}"
                   for x in _FIELDS)
    + "\n  FROM g),\n"
    "a AS (SELECT *, CASE WHEN k_amount = 'number' THEN n_amount "
    "WHEN k_amount = 'string' AND regexp_matches(s_amount, '^\\s*-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\s*$') "
    "THEN CAST(trim(s_amount) AS DOUBLE) END AS amt FROM f),\n"
    "v AS (SELECT *, CASE WHEN NOT obj THEN 'malformed' "
    "WHEN k_transaction_id <> 'string' THEN 'missing_transaction_id' "
    "WHEN k_customer_id <> 'string' THEN 'missing_customer_id' "
    "WHEN k_amount = 'null' THEN 'missing_amount' "
    "WHEN amt IS NULL OR isnan(amt) OR amt <= 0 THEN 'bad_amount' "
    f"WHEN {_bad_field()} THEN 'bad_field' END AS reason,\n"
    "  CASE WHEN obj AND k_transaction_id = 'string' THEN s_transaction_id END AS tid FROM a)\n"
)

VALIDATE_REQUESTS_SQL = _PARSED + "SELECT arrival_id, tid AS transaction_id, reason IS NULL AS valid, reason FROM v"


def _default_col(f):
    typ = "INTEGER" if f in INT_FEATURES else "DOUBLE"
    d = FIELD_DEFAULTS.get(f, 0)
    dv = "NULL" if d is None else repr(float(d)) if typ == "DOUBLE" else str(int(d))
    return f"CASE WHEN k_{f} = 'null' THEN CAST({dv} AS {typ}) ELSE CAST(n_{f} AS {typ}) END AS {f}"


_DEFAULTED = (
    "SELECT arrival_id, received_at, tid AS transaction_id, s_customer_id AS customer_id, "
    "CASE WHEN k_merchant_id = 'null' THEN 'MERCH_001' ELSE s_merchant_id END AS merchant_id, amt AS amount, "
    "CASE WHEN k_merchant_category = 'null' THEN 'general' ELSE s_merchant_category END AS merchant_category,\n  "
    + ",\n  ".join(_default_col(f) for f in REQUEST_FEATURE_ORDER)
    + "\nFROM v WHERE reason IS NULL"
)

REQUEST_DEFAULTS_SQL = _PARSED + "SELECT * EXCLUDE (received_at) FROM (" + _DEFAULTED + ")"


def _clean(c):
    return f"CASE WHEN {c} IS NULL OR isnan({c}::DOUBLE) OR isinf({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END"


SCORE_SCRUB_SQL = (_PARSED + "SELECT arrival_id, [" + ", ".join(_clean(c) for c in FEATURE_COLUMNS)
                   + "] AS features FROM (" + _DEFAULTED + ")")

_SCRUBBED = ("SELECT transaction_id, arrival_id, received_at, "
             + ", ".join(f"{_clean(c)} AS {c}" for c in FEATURE_COLUMNS)
             + " FROM (" + _DEFAULTED + ")")

_FIRST = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_id) AS rn FROM ("
          + _SCRUBBED + ")) WHERE rn = 1")

_SCORED = (
    "SELECT *, least(100, round_even(100.0 * (0.6 * p + 0.4 * a) + least(pts, 40), 0))::INT AS risk_score FROM ("
    "SELECT *, CASE WHEN impossible_travel = 1 THEN 0.95 WHEN is_high_risk_merchant = 1 THEN 0.40 ELSE 0.02 END::DOUBLE AS p, "
    "CASE WHEN impossible_travel = 1 THEN 0.90 WHEN is_high_risk_merchant = 1 THEN 0.30 ELSE 0.10 END::DOUBLE AS a, "
    "list_filter([CASE WHEN impossible_travel = 1 THEN 'IMPOSSIBLE_TRAVEL' END, "
    "CASE WHEN is_rapid_succession = 1 THEN 'RAPID_SUCCESSION' END, "
    "CASE WHEN is_high_risk_merchant = 1 THEN 'HIGH_RISK_MERCHANT' END, "
    "CASE WHEN amount_zscore > 5 THEN 'AMOUNT_ZSCORE_EXTREME' END, "
    "CASE WHEN is_new_merchant = 1 AND amount > 50000 THEN 'LARGE_NEW_MERCHANT_TXN' END, "
    "CASE WHEN txn_count_1h > 10 THEN 'VELOCITY_BURST_1H' END], lambda x: x IS NOT NULL) AS rule_flags, "
    "(CASE WHEN impossible_travel = 1 THEN 30 ELSE 0 END + CASE WHEN is_rapid_succession = 1 THEN 15 ELSE 0 END "
    "+ CASE WHEN is_high_risk_merchant = 1 THEN 10 ELSE 0 END + CASE WHEN amount_zscore > 5 THEN 20 ELSE 0 END "
    "+ CASE WHEN is_new_merchant = 1 AND amount > 50000 THEN 20 ELSE 0 END "
    "+ CASE WHEN txn_count_1h > 10 THEN 25 ELSE 0 END) AS pts FROM (" + _FIRST + "))"
)

_DECIDED = ("SELECT transaction_id, arrival_id, received_at, risk_score, "
            "CASE WHEN risk_score BETWEEN 0 AND 34 THEN 'ALLOW' WHEN risk_score BETWEEN 35 AND 69 THEN 'REVIEW' "
            "WHEN risk_score BETWEEN 70 AND 100 THEN 'BLOCK' ELSE 'REVIEW' END AS decision, "
            "p AS xgb_probability, a AS anomaly_score, rule_flags FROM (" + _SCORED + ")")

REQUEST_SCORING_SQL = (_PARSED + "SELECT transaction_id, arrival_id, risk_score, decision, xgb_probability, "
                       "anomaly_score, rule_flags FROM (" + _DECIDED + ")")

STREAM_REQUEST_SCORING_SQL = REQUEST_SCORING_SQL

STREAM_DECISION_COUNTERS_SQL = (
    _PARSED + "SELECT count(*) AS total, count(*) FILTER (WHERE decision = 'ALLOW') AS allow_count, "
    "count(*) FILTER (WHERE decision = 'REVIEW') AS review_count, "
    "count(*) FILTER (WHERE decision = 'BLOCK') AS block_count, "
    "coalesce(100.0 * count(*) FILTER (WHERE decision = 'BLOCK') / nullif(count(*), 0), 0) AS block_rate_pct "
    "FROM (" + _DECIDED + ")")

STREAM_LATEST_FEED_SQL = (
    _PARSED + "SELECT row_number() OVER (ORDER BY arrival_id DESC)::INT AS feed_rank, transaction_id, arrival_id, "
    "received_at, risk_score, decision FROM (" + _DECIDED + ") ORDER BY arrival_id DESC LIMIT 50")

QUARANTINE_SUMMARY_SQL = (_PARSED + "SELECT reason, count(*) AS rejected, "
                          "100.0 * count(*) / (SELECT count(*) FROM risk_requests) AS rejected_pct "
                          "FROM v WHERE reason IS NOT NULL GROUP BY reason")
