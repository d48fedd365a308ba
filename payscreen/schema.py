"""Transaction, alert and lake schemas, enum symbols and declared defaults.

The transaction record exists in two versions.  V1 has 17 fields; V2 appends
``is_fraud`` and ``fraud_reason``.  One superset (V2) reader schema decodes
both; a V1 payload simply leaves the two fraud fields NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

CUSTOMER_PROFILE = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("account_age_days", T.IntegerType()),
        T.StructField("average_transaction_amount", T.DoubleType()),
        T.StructField("transaction_count_24h", T.IntegerType()),
    ]
)

TRANSACTION_V1 = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_last_4", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("is_online", T.BooleanType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("customer_profile", CUSTOMER_PROFILE),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

FRAUD_FIELDS = T.StructType(
    [
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("fraud_reason", T.StringType()),
    ]
)

TRANSACTION_V2 = T.StructType(TRANSACTION_V1.fields + FRAUD_FIELDS.fields)

V1_COLUMNS = TRANSACTION_V1.fieldNames()
V2_COLUMNS = TRANSACTION_V2.fieldNames()

# Enum symbols of the transaction schema, exactly as declared.
MERCHANT_CATEGORIES = [
    "RETAIL",
    "RESTAURANT",
    "TRAVEL",
    "ENTERTAINMENT",
    "GROCERIES",
    "HEALTH",
    "UTILITIES",
    "ONLINE",
    "OTHER",
]
CARD_TYPES = ["CREDIT", "DEBIT", "PREPAID"]
TRANSACTION_TYPES = ["PURCHASE", "WITHDRAWAL", "TRANSFER", "REFUND", "PAYMENT"]

# Reasons the producer's rule cascade can give, highest priority first.
FRAUD_REASONS = [
    "velocity_check_failed",
    "unusual_amount",
    "suspicious_location",
    "anomaly_detected",
    "none",
]

# Declared defaults of the V2 schema, applied when upgrading a record.
DEFAULT_CURRENCY = "USD"
DEFAULT_IS_ONLINE = False
DEFAULT_TRANSACTION_COUNT_24H = 0
DEFAULT_IS_FRAUD = False
DEFAULT_FRAUD_REASON = "none"

# Fields that are required and have no default: a NULL here breaks the
# contract.  Nested names are only checked when their record is present.
REQUIRED_TOP_LEVEL = [
    "transaction_id",
    "timestamp",
    "amount",
    "merchant_id",
    "merchant_category",
    "customer_id",
    "card_type",
    "card_last_4",
    "location",
    "transaction_type",
    "customer_profile",
]
REQUIRED_LOCATION = ["country", "city"]
REQUIRED_PROFILE = ["account_age_days", "average_transaction_amount"]

# Derived columns the screening job adds, in lake order.
LAKE_COLUMNS = V2_COLUMNS + [
    "processed_at",
    "processing_date",
    "transaction_time",
    "is_fraud_detected",
    "fraud_detection_reason",
    "year",
    "month",
    "day",
]
LAKE_PARTITION_COLUMNS = ["year", "month", "day"]

ALERT_DOCUMENT_COLUMNS = [
    "transaction_id",
    "transaction_time",
    "customer_id",
    "card_last_4",
    "amount",
    "merchant_id",
    "merchant_category",
    "country",
    "city",
    "is_fraud",
    "fraud_reason",
    "risk_score",
    "processed_at",
]

ALERT_DOCUMENT_SCHEMA = T.StructType([
    T.StructField(c, {
        "transaction_time": T.TimestampType(), "amount": T.DoubleType(), "is_fraud": T.BooleanType(),
        "risk_score": T.DoubleType(), "processed_at": T.TimestampType(),
    }.get(c, T.StringType()))
    for c in ALERT_DOCUMENT_COLUMNS
])

ALERT_MESSAGE_FIELDS = [
    "transaction_id",
    "transaction_time",
    "customer_id",
    "amount",
    "merchant_category",
    "country",
    "is_fraud",
    "fraud_reason",
    "risk_score",
]

DEBUG_VIEW_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount",
    "is_fraud_detected",
    "fraud_detection_reason",
]

# The alert topic's JSON payload, read back with typed fields.
ALERT_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("fraud_reason", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
    ]
)

# Columns of a landed topic (Kafka record layout).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
