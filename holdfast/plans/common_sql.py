"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

RUN_TIME = "timestamp '2026-01-01 00:00:00'"

ATTRIBUTES = "age, income, account_type, tenure_months, location, has_credit_card, num_products, is_active_member, churn"

FIRST_CUSTOMER_ROWS = """
select * from customer_extract qualify row_number() over (partition by customer_id order by row_no) = 1
"""

TOTAL_SPEND_EXPR = "coalesce(sum(amount) filter (not isnan(amount)), 0)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null unless it matches the expected format."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}') and {expr} > '0001', try_cast({expr} as timestamp), null)"


def days_between_sql(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::bigint"


def json_field_sql(key: str, sql_type: str) -> str:
    """Return SQL that extracts a top-level field of ``additional_info`` as a varchar or a double.

    The expression is null if the JSON is invalid or the field is missing or has a different type.
    """
    json_types = (
        "'VARCHAR'" if sql_type == "varchar" else "'DOUBLE', 'BIGINT', 'UBIGINT'"
    )
    doc = "case when json_valid(additional_info) then additional_info end"
    return f"case when json_type({doc}, '$.{key}') in ({json_types}) then (({doc}) ->> '$.{key}')::{sql_type} end"
