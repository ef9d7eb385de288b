"""Column names and types of the tables and payloads. Nothing in the library infers a schema."""

from __future__ import annotations

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


TIME = "trans_date_trans_time"

PAYMENT_SCHEMA = {
    TIME: "timestamp_ntz",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "job": "string",
    "dob": "date",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
}

# A payment in the labelled history and in CSV exports.
TRANSACTION_SCHEMA = {"id": "bigint", **PAYMENT_SCHEMA, "is_fraud": "int"}

# A payment in incoming JSON and in the history store, with its timestamp and birth date unparsed.
RAW_PAYMENT_SCHEMA = {**PAYMENT_SCHEMA, TIME: "string", "dob": "string"}

# Categorical columns that are label-encoded for the serving model.
LABEL_COLUMNS = ("merchant", "category", "gender", "city", "state", "job")

FLAGS = ("unusual_amount", "uncommon_merchant", "late_night_transaction")

# Input features for the batch trainer's random forest, boosted-tree and linear classifiers.
MODEL_INPUTS = ("amt", *FLAGS)

# Columns that the online feature job adds to a payment.
ONLINE_FEATURES = (
    "trans_year",
    "trans_month",
    "trans_day",
    "dob_year",
    "dob_month",
    "dob_day",
    "gender_encoded",
    "age",
    "trans_hour",
    "amt_zscore",
    *FLAGS,
    "transaction_month",
    "transaction_day",
    "transaction_day_of_week",
)

# The 33 numeric features available to the serving tree model; excludes date/time and free text.
SCORING_COLUMNS = (
    "id",
    *(
        name
        for name, dtype in RAW_PAYMENT_SCHEMA.items()
        if dtype != "string" or name in LABEL_COLUMNS
    ),
    *ONLINE_FEATURES,
    "time_duration",
)

REQUEST_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

# An accepted request as stored at ingestion. Here ``is_fraud`` is a flag, not a training label.
DOCUMENT_SCHEMA = {
    **REQUEST_SCHEMA,
    **RAW_PAYMENT_SCHEMA,
    "trans_session": "string",
    "is_fraud": "boolean",
}

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "publish_time": "timestamp_ntz",
    "data": "string",
}

TOPICS = ("raw_messages", "feature_messages", "result_messages", "alert_messages")

TREE_NODE_SCHEMA = {
    "feature": "string",
    "threshold": "double",
    "below": "int",
    "not_below": "int",
    "missing": "int",
    "leaf": "double",
}

TABLE_SCHEMAS: dict[str, Fields] = {
    "card_transactions": TRANSACTION_SCHEMA,
    "export_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
    "inlet_requests": REQUEST_SCHEMA,
    "stored_transactions": {
        "doc_id": "bigint",
        "stored_at": "timestamp_ntz",
        **RAW_PAYMENT_SCHEMA,
        "trans_session": "string",
        "is_fraud": "boolean",
    },
    "raw_messages": MESSAGE_SCHEMA,
    "feature_messages": {**MESSAGE_SCHEMA, "data": "binary"},
    "result_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "label_encoders": {"column_name": "string", "classes": "array<string>"},
    "model_trees": {
        "tree_id": "bigint",
        "nodes": f"array<struct<{to_ddl(TREE_NODE_SCHEMA)}>>",
    },
    "linear_models": {
        "model_name": "string",
        "intercept": "double",
        **{f"w_{name}": "double" for name in MODEL_INPUTS},
    },
}
