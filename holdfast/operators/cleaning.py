"""Customer data cleaning: impute nulls, deduplicate, clip ages and encode categories.

Fitting and applying are separate steps, so that new customers can be cleaned with the same
parameters that a model was trained with.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import prepare_lookup_join
from holdfast.operators.ordering import top_n_per_group, with_row_index
from holdfast.operators.quantiles import exact_quantiles
from holdfast.runtime import run_concurrently, materialize
from holdfast.schemas import CLEAN_CUSTOMERS_SCHEMA

IMPUTED_COLUMNS = ("age", "income")
ENCODED_COLUMNS = ("account_type", "location")

# Ages are clipped to this range.
MIN_AGE, MAX_AGE = 18, 80


@dataclass(frozen=True)
class CleaningParams:
    """Parameters fitted on a customers file. Category codes stay in a DataFrame because cardinality may be high."""

    medians: Mapping[str, float | None]
    codes: DataFrame


def deduplicate_customers(
    customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep each customer's first row in file order. Null IDs are treated as a single customer."""
    return top_n_per_group(customers, [*within, "customer_id"], ["row_no"])


def get_first_customer_values(
    customers: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return selected columns of the rows ``deduplicate_customers`` keeps. Avoids a sort if they are numeric."""
    agg_exprs = [F.expr(f"min_by(`{name}`, row_no) as `{name}`") for name in columns]
    return customers.groupBy(*within, "customer_id").agg(*agg_exprs)


def get_labelled_customers(
    customers: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the churn label and requested attributes of customers whose first row has a valid label."""
    labelled = get_first_customer_values(customers, ["churn", *attributes]).filter(
        "churn in (0, 1)"
    )
    return labelled.selectExpr("customer_id", "int(churn) as churn", *attributes)


def fit_medians(customers: DataFrame) -> dict[str, float | None]:
    """Compute the exact medians of the imputed columns over all rows, including duplicate customers."""
    return exact_quantiles(customers, IMPUTED_COLUMNS, Fraction(1, 2))


def fit_codes(firsts: DataFrame) -> DataFrame:
    """Fit zero-based category codes per column on deduplicated customers, in code-point order with nulls last."""
    categories = (
        firsts.unpivot([], list(ENCODED_COLUMNS), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("customers"))
    )
    indexed = with_row_index(
        categories, [F.asc_nulls_last("category")], "code", within=["column_name"]
    )
    return indexed.select("column_name", "category", "code", "customers")


def fit_cleaning(customers: DataFrame) -> CleaningParams:
    """Fit the medians and category codes on a customers file."""
    fit_tasks = partial(fit_medians, customers), partial(
        fit_codes, deduplicate_customers(customers)
    )
    return CleaningParams(*run_concurrently(customers.sparkSession, *fit_tasks))


def impute_median(name: str, medians: Mapping[str, float | None]) -> Column:
    """Cast a column to double and replace nulls with its median."""
    return F.coalesce(F.col(name).cast("double"), F.lit(medians[name]))


def make_cleaner(params: CleaningParams) -> Callable[[DataFrame], DataFrame]:
    """Return a function that imputes, clips and encodes each row independently. Unseen categories encode to null."""

    def prepare_encoder(name: str) -> Callable[[DataFrame], DataFrame]:
        # Wrap the join key in a struct to make the join null-safe.
        codes = params.codes.filter(f"column_name = '{name}'")
        return prepare_lookup_join(
            codes.selectExpr("struct(category) as _key", f"code as {name}_encoded"),
            "_key",
        )

    encoders = run_concurrently(
        params.codes.sparkSession,
        *[partial(prepare_encoder, name) for name in ENCODED_COLUMNS],
    )
    age = impute_median("age", params.medians)
    clipped_age = (
        F.when(age < MIN_AGE, MIN_AGE).when(age > MAX_AGE, MAX_AGE).otherwise(age)
    )

    def clean(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {"age": clipped_age, "income": impute_median("income", params.medians)}
        )
        for name, encode in zip(ENCODED_COLUMNS, encoders):
            df = encode(
                df.withColumn("_key", F.expr(f"struct({name} as category)"))
            ).drop("_key")
        return df

    return clean


def apply_cleaning(
    customers: DataFrame, params: CleaningParams | None = None
) -> DataFrame:
    """Return one cleaned row per customer, fitting the parameters on the input if none are given."""
    deduplicated = deduplicate_customers(customers)
    if params is None:
        medians, (deduplicated, codes) = run_concurrently(
            customers.sparkSession,
            partial(fit_medians, customers),
            partial(_materialize_and_fit_codes, deduplicated),
        )
        params = CleaningParams(medians, codes)
    return make_cleaner(params)(deduplicated).select(*CLEAN_CUSTOMERS_SCHEMA.names)


def _materialize_and_fit_codes(firsts: DataFrame) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(firsts)
    return materialized, fit_codes(materialized)
