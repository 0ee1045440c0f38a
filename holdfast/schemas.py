"""Schemas for the input tables and the stored features and scores.

Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def field_types(struct: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct}


CUSTOMER_FILE_SCHEMA = schema(
    customer_id=STRING,
    age=BIGINT,
    income=BIGINT,
    account_type=STRING,
    tenure_months=BIGINT,
    location=STRING,
    has_credit_card=BIGINT,
    num_products=BIGINT,
    is_active_member=BIGINT,
    churn=BIGINT,
)
TRANSACTION_FILE_SCHEMA = schema(
    transaction_id=BIGINT,
    customer_id=STRING,
    transaction_date=TIMESTAMP,
    amount=DOUBLE,
    transaction_type=STRING,
    merchant_category=STRING,
)
SUPPORT_FILE_SCHEMA = schema(
    ticket_id=BIGINT,
    customer_id=STRING,
    ticket_date=TIMESTAMP,
    resolution_time_hours=DOUBLE,
    satisfaction_score=BIGINT,
)

CUSTOMER_COLUMNS = tuple(CUSTOMER_FILE_SCHEMA.names)
CUSTOMER_ATTRIBUTES = CUSTOMER_COLUMNS[1:]

# Extracts keep dates as strings so that ingestion is lossless. row_no is the row's position in
# the customers file and is the tiebreaker when deduplicating customers.
CUSTOMER_EXTRACT_SCHEMA = schema(row_no=BIGINT, **field_types(CUSTOMER_FILE_SCHEMA))
TRANSACTION_EXTRACT_SCHEMA = schema(
    **field_types(TRANSACTION_FILE_SCHEMA) | {"transaction_date": STRING},
    received_at=TIMESTAMP,
)
SUPPORT_EXTRACT_SCHEMA = schema(
    **field_types(SUPPORT_FILE_SCHEMA) | {"ticket_date": STRING}, received_at=TIMESTAMP
)


@dataclass(frozen=True)
class Entity:
    """One of the three record types delivered by the source systems."""

    name: str
    table: str
    file_schema: StructType
    extract_schema: StructType

    @property
    def header(self) -> str:
        return ",".join(self.file_schema.names)


CUSTOMERS = Entity(
    "customers", "customer_extract", CUSTOMER_FILE_SCHEMA, CUSTOMER_EXTRACT_SCHEMA
)
TRANSACTIONS = Entity(
    "transactions",
    "transaction_extract",
    TRANSACTION_FILE_SCHEMA,
    TRANSACTION_EXTRACT_SCHEMA,
)
SUPPORT = Entity(
    "support", "support_extract", SUPPORT_FILE_SCHEMA, SUPPORT_EXTRACT_SCHEMA
)

# Listed in ingestion order.
ENTITIES = (CUSTOMERS, TRANSACTIONS, SUPPORT)

# The raw text of a malformed CSV record and the reason it was rejected: wrong field count or unclosed quote.
MALFORMED_RECORDS_SCHEMA = schema(malformed_line=STRING, malformed_reason=STRING)
REASON_WRONG_SHAPE = "shape"
REASON_OPEN_QUOTE = "open_quote"

CUSTOMER_SNAPSHOTS_SCHEMA = schema(
    snapshot_id=STRING, **field_types(CUSTOMER_EXTRACT_SCHEMA)
)
EXTRACT_LINES_SCHEMA = schema(
    delivery_id=BIGINT, entity=STRING, line_no=BIGINT, line=STRING
)
SCORE_HISTORY_SCHEMA = schema(
    run_id=STRING, model_name=STRING, customer_id=STRING, churn_probability=DOUBLE
)
FEATURE_REQUESTS_SCHEMA = schema(request_id=BIGINT, customer_ids=ArrayType(STRING))
FEATURE_CATALOG_SCHEMA = schema(
    feature_name=STRING,
    description=STRING,
    feature_type=STRING,
    registry_version=STRING,
    created_at=TIMESTAMP,
)

# A flow is one deployment of the daily job, with its own log, manifest and raw data directory.
FLOWS_SCHEMA = schema(flow_id=BIGINT, flow_name=STRING)
STAGE_METRICS_SCHEMA = schema(
    entry_id=BIGINT,
    flow_id=BIGINT,
    logged_at=TIMESTAMP,
    stage=STRING,
    duration_seconds=DOUBLE,
    status=STRING,
    additional_info=STRING,
)
VERSION_FILES_TYPE = ArrayType(schema(type=STRING, path=STRING, size=BIGINT))
DATA_VERSIONS_SCHEMA = schema(
    version_no=BIGINT,
    flow_id=BIGINT,
    version_id=STRING,
    created_at=TIMESTAMP,
    description=STRING,
    files=VERSION_FILES_TYPE,
)
RAW_FILES_SCHEMA = schema(
    flow_id=BIGINT, path=STRING, size=BIGINT, created_at=TIMESTAMP
)

INPUT_TABLE_SCHEMAS = {
    "customer_extract": CUSTOMER_EXTRACT_SCHEMA,
    "transaction_extract": TRANSACTION_EXTRACT_SCHEMA,
    "support_extract": SUPPORT_EXTRACT_SCHEMA,
    "customer_snapshots": CUSTOMER_SNAPSHOTS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "score_history": SCORE_HISTORY_SCHEMA,
    "feature_requests": FEATURE_REQUESTS_SCHEMA,
    "feature_catalog": FEATURE_CATALOG_SCHEMA,
    "flows": FLOWS_SCHEMA,
    "stage_metrics": STAGE_METRICS_SCHEMA,
    "data_versions": DATA_VERSIONS_SCHEMA,
    "raw_files": RAW_FILES_SCHEMA,
}

CLEAN_CUSTOMERS_SCHEMA = schema(
    **field_types(CUSTOMER_FILE_SCHEMA) | {"age": DOUBLE, "income": DOUBLE},
    account_type_encoded=BIGINT,
    location_encoded=BIGINT,
)
TRANSACTION_FEATURES_SCHEMA = schema(
    total_amount=DOUBLE,
    avg_amount=DOUBLE,
    transaction_count=BIGINT,
    amount_std=DOUBLE,
    days_since_last_transaction=BIGINT,
    most_frequent_type=STRING,
    unique_merchants=BIGINT,
)
SUPPORT_FEATURES_SCHEMA = schema(
    total_tickets=BIGINT, avg_resolution_time=DOUBLE, avg_satisfaction=DOUBLE
)
FEATURE_TABLE_SCHEMA = schema(
    **field_types(CLEAN_CUSTOMERS_SCHEMA),
    **field_types(TRANSACTION_FEATURES_SCHEMA),
    **field_types(SUPPORT_FEATURES_SCHEMA),
    income_per_product=DOUBLE,
    amount_per_transaction=DOUBLE,
    tickets_per_tenure=DOUBLE,
    is_high_value=INT,
    is_recent_customer=INT,
    has_complaints=INT,
)
SCORES_SCHEMA = schema(
    customer_id=STRING, model_name=STRING, churn_probability=DOUBLE, prediction=INT
)

# Feature table columns used as classifier inputs, in feature vector order.
MODEL_FEATURES = (
    "age",
    "income",
    "tenure_months",
    "account_type_encoded",
    "location_encoded",
    "has_credit_card",
    "num_products",
    "is_active_member",
    "total_amount",
    "avg_amount",
    "transaction_count",
    "amount_std",
    "days_since_last_transaction",
    "unique_merchants",
    "total_tickets",
    "avg_resolution_time",
    "avg_satisfaction",
    "income_per_product",
    "amount_per_transaction",
    "tickets_per_tenure",
    "is_high_value",
    "is_recent_customer",
    "has_complaints",
)
