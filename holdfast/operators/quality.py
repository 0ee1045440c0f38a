"""Data quality checks for the extracts. All rules on a table are evaluated in a single pass."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.dates import parse_timestamp, timestamp_literal
from holdfast.functions.numbers import lenient_cast, total, nan_to_null
from holdfast.runtime import run_concurrently, union_all
from holdfast.schemas import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    CUSTOMER_FILE_SCHEMA,
    CUSTOMERS,
    ENTITIES,
    REASON_OPEN_QUOTE,
    STRING,
    field_types,
)

# Record-level checks, which count quarantined CSV records.
RECORD_CHECKS = ("well_formed", "closed_quotes")
CHECKS = (
    "present",
    "typed",
    "between",
    "readable_date",
    "not_in_future",
    *RECORD_CHECKS,
)
SEVERITIES = ("warning", "error")

# Columns of the customers file whose type must match the declared schema.
TYPE_CHECKED_COLUMNS = ("customer_id", "age", "income", "churn")

# Issue messages used in quality reports.
WRONG_TYPE_MESSAGE = "Column {} has incorrect data type"
NEGATIVE_INCOME_MESSAGE = "Negative income values found"
AGE_OUT_OF_RANGE_MESSAGE = "Age values outside valid range (18-100)"
UNCLOSED_QUOTES_MESSAGE = "Quoted fields of the {} file span lines or stay open"


@dataclass(frozen=True)
class Rule:
    """A constraint that every row of an entity should satisfy. Nulls violate only the ``present`` check.

    ``typed`` requires that a column's values can be cast to its declared type.
    ``low`` and ``high`` are the inclusive bounds of the ``between`` check. A violation blocks the
    run if the rule's severity is ``error``, and is then reported with the ``issue`` message.
    """

    entity: str
    name: str
    check: str
    column: str | None = None
    low: float | None = None
    high: float | None = None
    severity: str = "warning"
    issue: str | None = None

    def __post_init__(self) -> None:
        choices = {
            "entity": tuple(entity.name for entity in ENTITIES),
            "check": CHECKS,
            "severity": SEVERITIES,
        }
        for field, allowed in choices.items():
            if getattr(self, field) not in allowed:
                raise ValueError(
                    f"The {field} of rule {self.name} must be one of {allowed}."
                )
        if self.column is None and self.check not in RECORD_CHECKS:
            raise ValueError(f"Rule {self.name} needs a column.")
        if self.check == "between" and self.low is None and self.high is None:
            raise ValueError(f"Rule {self.name} needs a bound.")

    @property
    def blocks(self) -> bool:
        return self.severity == "error"

    @property
    def item(self) -> str:
        """The rule's metric name in the quality report, prefixed with the entity name except for customers."""
        return (
            self.name if self.entity == CUSTOMERS.name else f"{self.entity}_{self.name}"
        )

    def broken(self, run_time: datetime) -> Column:
        """Return a predicate that is true for rows that violate the rule, and false or null otherwise."""
        if self.check in RECORD_CHECKS:
            return (
                F.col("malformed_reason") == REASON_OPEN_QUOTE
                if self.check == "closed_quotes"
                else F.lit(True)
            )
        value = F.col(self.column)
        if self.check == "typed":
            [declared_field] = [
                entity.extract_schema[self.column]
                for entity in ENTITIES
                if entity.name == self.entity
            ]
            return (
                value.isNotNull()
                & lenient_cast(
                    value.cast("string"), STRING, declared_field.dataType
                ).isNull()
            )
        if self.check == "present":
            return value.isNull()
        if self.check == "between":
            numeric_value = F.nanvl(value.try_cast("double"), F.lit(None))
            return (numeric_value < F.lit(self.low)) | (
                numeric_value > F.lit(self.high)
            )
        if self.check == "readable_date":
            return value.isNotNull() & parse_timestamp(value).isNull()
        return parse_timestamp(value) > timestamp_literal(run_time)


EXTRACT_RULES = (
    Rule("customers", "id_missing", "present", "customer_id"),
    Rule("customers", "income_negative", "between", "income", low=0, severity="error"),
    Rule("customers", "age_out_of_range", "between", "age", low=18, high=100),
    Rule("transactions", "id_missing", "present", "customer_id"),
    Rule("transactions", "date_unreadable", "readable_date", "transaction_date"),
    Rule("transactions", "date_in_future", "not_in_future", "transaction_date"),
    Rule("support", "id_missing", "present", "customer_id"),
    Rule("support", "date_unreadable", "readable_date", "ticket_date"),
    Rule("support", "date_in_future", "not_in_future", "ticket_date"),
    Rule("support", "hours_negative", "between", "resolution_time_hours", low=0),
)

# Quality gate for the daily job. Out-of-range ages are only a warning, since cleaning clips them.
QUALITY_GATE_RULES = (
    Rule(
        "customers",
        "negative_incomes",
        "between",
        "income",
        low=0,
        severity="error",
        issue=NEGATIVE_INCOME_MESSAGE,
    ),
    Rule(
        "customers",
        "ages_out_of_range",
        "between",
        "age",
        low=18,
        high=100,
        issue=AGE_OUT_OF_RANGE_MESSAGE,
    ),
)


@dataclass(frozen=True)
class QualityReport:
    """Quality metrics and blocking issues for a run's extracts."""

    counts: Mapping[str, int]
    issues: Sequence[str]

    def items(self) -> list[tuple[str, int]]:
        """Return the report as (metric, value) pairs, ending with the ``passed`` flag."""
        return [*self.counts.items(), ("passed", int(not self.issues))]


def validate_extracts(
    extracts: Mapping[str, DataFrame],
    run_time: datetime,
    rules: Sequence[Rule] = QUALITY_GATE_RULES,
    quarantines: Mapping[str, DataFrame] = MappingProxyType({}),
) -> QualityReport:
    """Profile the customers extract, validate its column types, and count rule violations in all given extracts.

    Rules that refer to a missing extract, quarantine or column are skipped. Regardless of ``rules``, the report also
    counts unparseable values and malformed records. Of those, only unclosed quotes are a blocking issue, unless
    overridden by a rule with the same name.
    """
    customers = extracts[CUSTOMERS.name]
    rules = list(
        {
            rule.item: rule
            for rule in [*_build_data_loss_rules(extracts, quarantines), *rules]
        }.values()
    )
    extract_metrics = defaultdict(dict)
    quarantine_metrics = defaultdict(dict)
    extract_metrics[CUSTOMERS.name] = {
        "total_records": F.count("*"),
        **{
            f"missing_{name}": _missing_count_expr(customers, name)
            for name in CUSTOMER_COLUMNS
            if name in customers.columns
        },
    }
    for rule in rules:
        if rule.check in RECORD_CHECKS and rule.entity in quarantines:
            quarantine_metrics[rule.entity][rule.item] = F.count_if(
                rule.broken(run_time)
            )
        elif rule.entity in extracts and rule.column in extracts[rule.entity].columns:
            extract_metrics[rule.entity][rule.item] = F.count_if(rule.broken(run_time))

    def aggregate_metrics(
        df: DataFrame | GroupedData, metrics: Mapping[str, Column]
    ) -> DataFrame:
        return df.agg(*[expr.alias(metric) for metric, expr in metrics.items()])

    # Aggregate by customer first so that duplicates are counted in the same pass.
    by_customer = aggregate_metrics(
        customers.groupBy("customer_id"), extract_metrics.pop(CUSTOMERS.name)
    )
    sum_exprs = {
        metric: F.expr(f"nvl(sum(`{metric}`), 0)") for metric in by_customer.columns[1:]
    }
    metric_dfs = [
        aggregate_metrics(
            by_customer,
            sum_exprs
            | {"duplicate_customers": F.expr("nvl(sum(total_records - 1), 0)")},
        ),
        *[
            aggregate_metrics(extracts[name], metrics)
            for name, metrics in extract_metrics.items()
        ],
        *[
            aggregate_metrics(quarantines[name], metrics)
            for name, metrics in quarantine_metrics.items()
        ],
    ]
    metric_rows = run_concurrently(
        customers.sparkSession, *[df.first for df in metric_dfs]
    )
    counts = {
        metric: count for row in metric_rows for metric, count in row.asDict().items()
    }
    issues = [
        WRONG_TYPE_MESSAGE.format(name)
        for name in find_type_mismatches(
            customers.schema, CUSTOMER_FILE_SCHEMA, TYPE_CHECKED_COLUMNS
        )
    ]
    issues += [
        rule.issue or f"Rule {rule.item} is broken"
        for rule in rules
        if rule.blocks and counts.get(rule.item)
    ]
    return QualityReport(counts, issues)


def _build_data_loss_rules(
    extracts: Mapping[str, DataFrame], quarantines: Mapping[str, DataFrame]
) -> Iterator[Rule]:
    for entity in ENTITIES:
        name = entity.name
        expected_schema = entity.extract_schema
        if name in extracts:
            for col_name in find_type_mismatches(
                extracts[name].schema, expected_schema, expected_schema.names
            ):
                yield Rule(name, f"unreadable_{col_name}", "typed", col_name)
        if name in quarantines:
            yield Rule(name, "malformed_records", "well_formed")
            yield Rule(
                name,
                "open_quotes",
                "closed_quotes",
                severity="error",
                issue=UNCLOSED_QUOTES_MESSAGE.format(name),
            )


def find_type_mismatches(
    actual_schema: StructType, expected_schema: StructType, col_names: Sequence[str]
) -> list[str]:
    """Return the given columns whose actual type differs from the expected type. Missing columns are ignored."""
    actual_types = field_types(actual_schema)
    expected_types = field_types(expected_schema)
    return [
        name
        for name in col_names
        if actual_types.get(name, expected_types[name]) != expected_types[name]
    ]


def evaluate_rules(
    extracts: Mapping[str, DataFrame], rules: Sequence[Rule], run_time: datetime
) -> DataFrame:
    """Return each column-level rule's violation count and whether it blocks the run."""
    rules = [rule for rule in rules if rule.check not in RECORD_CHECKS]
    if not rules:
        raise ValueError("At least one rule on a column is needed.")

    def evaluate_entity(entity: str) -> DataFrame:
        rule_results = []
        for rule in (rule for rule in rules if rule.entity == entity):
            violation_count = F.count_if(rule.broken(run_time))
            rule_results.append(
                F.struct(
                    F.lit(entity).alias("entity"),
                    F.lit(rule.name).alias("rule_name"),
                    F.count("*").alias("checked_rows"),
                    violation_count.alias("bad_rows"),
                    ((violation_count > 0) & rule.blocks).alias("blocking"),
                )
            )
        return (
            extracts[entity]
            .agg(F.array(*rule_results).alias("outcomes"))
            .select(F.inline("outcomes"))
        )

    return union_all(
        evaluate_entity(entity)
        for entity in dict.fromkeys(rule.entity for rule in rules)
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count and null fraction. NaN counts as null."""
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        *[_missing_count_expr(df, name).alias(name) for name in df.columns],
    )
    return counts_df.unpivot(
        "row_count", df.columns, "column_name", "null_count"
    ).selectExpr(
        "column_name",
        "row_count",
        "null_count",
        "try_divide(null_count, row_count) as null_share",
    )


def _missing_count_expr(df: DataFrame, col_name: str) -> Column:
    can_be_nan = df.schema[col_name].dataType.simpleString() in ("float", "double")
    return F.expr(
        f"count_if(`{col_name}` is null"
        + (f" or isnan(`{col_name}`))" if can_be_nan else ")")
    )


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return customer IDs with multiple rows, flagged as conflicting if their min and max attribute structs differ."""
    attributes_expr = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"
    return (
        customers.groupBy("customer_id")
        .agg(
            F.expr("count(*) - 1 as extra_rows"),
            F.expr("min(row_no) as first_row_no"),
            F.expr("max(row_no) as last_row_no"),
            F.expr(f"min({attributes_expr}) != max({attributes_expr}) as conflicting"),
        )
        .filter("extra_rows > 0")
    )


def find_duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return duplicated transaction IDs with the min, max and sum of their amounts."""
    transactions_with_id = transactions.filter("transaction_id is not null").withColumn(
        "amount", nan_to_null("amount")
    )
    return (
        transactions_with_id.groupBy("transaction_id")
        .agg(
            F.expr("count(*) - 1 as extra_rows"),
            F.expr("min(received_at) as first_received_at"),
            F.expr("max(received_at) as last_received_at"),
            F.expr("min(amount) as min_amount"),
            F.expr("max(amount) as max_amount"),
            F.expr("coalesce(sum(amount), 0) as counted_amount"),
        )
        .filter("extra_rows > 0")
    )


def find_orphan_activity(
    customers: DataFrame, transactions: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Aggregate transactions and tickets for each ID with no matching customer. A null ID never matches."""
    activity = union_all(
        [
            transactions.selectExpr("customer_id", "amount", "true as is_transaction"),
            tickets.selectExpr("customer_id", "false as is_transaction"),
        ]
    )
    activity_by_id = activity.groupBy("customer_id").agg(
        F.expr("count_if(is_transaction) as transaction_rows"),
        F.expr("count_if(not is_transaction) as ticket_rows"),
        total("amount").alias("total_amount"),
    )
    return activity_by_id.join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
