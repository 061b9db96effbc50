"""Reference SQL (DuckDB dialect) for the current-row views.

Each constant is a CTE list body; query SQL is composed from them and is
used by the test suite to check the Spark jobs on the same tables.
"""

# Amount text to number: trimmed plain decimal, anything else 0.
AMOUNT_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), '^-?[0-9]+(\\.[0-9]+)?$') "
    "THEN CAST(regexp_replace(amount, '^\\s+|\\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END"
)

# Current transactions: exact copies once, latest ingested_at per id.
CURRENT_TXNS_CTE = f"""
current_txns AS (
  SELECT transaction_id, customer_id, merchant_id, {AMOUNT_SQL} AS amount, amount AS amount_text,
         transaction_time, merchant_category, latitude, longitude, is_fraud
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY ingested_at DESC NULLS LAST, customer_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                                              amount DESC NULLS LAST, transaction_time DESC NULLS LAST,
                                              merchant_category DESC NULLS LAST, latitude DESC NULLS LAST,
                                              longitude DESC NULLS LAST, is_fraud DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM card_txns))
  WHERE rn = 1
)"""

# Current decisions: exact copies once, latest scoring time per id.
CURRENT_DECISIONS_CTE = """
current_decisions AS (
  SELECT transaction_id, risk_score, decision, xgb_probability, anomaly_score, rule_flags,
         "timestamp", scored_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY scored_at DESC NULLS LAST, risk_score DESC NULLS LAST,
                                              decision DESC NULLS LAST, xgb_probability DESC NULLS LAST,
                                              anomaly_score DESC NULLS LAST, rule_flags DESC NULLS LAST,
                                              "timestamp" DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT *, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS scored_at
              FROM risk_decisions))
  WHERE rn = 1
)"""

# Decisions with the label of their current transaction.
LABELLED_DECISIONS_CTE = CURRENT_TXNS_CTE + "," + CURRENT_DECISIONS_CTE + """,
labelled AS (
  SELECT d.*, t.is_fraud AS label, t.customer_id, t.merchant_category
  FROM current_decisions d JOIN current_txns t USING (transaction_id)
  WHERE t.is_fraud IS NOT NULL
)"""
