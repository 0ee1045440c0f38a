"""Change tracking across daily customer snapshots: master table upserts, SCD Type 2 history, diffs and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.cleaning import deduplicate_customers
from holdfast.operators.joins import lookup_join
from holdfast.operators.quantiles import order_statistics
from holdfast.runtime import materialize
from holdfast.schemas import (
    BOOLEAN,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_FILE_SCHEMA,
    STRING,
    schema,
    field_types,
)

CUSTOMER_MASTER_SCHEMA = schema(
    **field_types(CUSTOMER_FILE_SCHEMA),
    first_snapshot=STRING,
    last_snapshot=STRING,
    is_present=BOOLEAN,
)

DRIFT_COLUMNS = ("age", "income", "tenure_months")
DRIFT_BINS = 10

_STATE_EXPR = f"struct({', '.join(CUSTOMER_ATTRIBUTES)})"


def get_customer_states(snapshots: DataFrame) -> DataFrame:
    """Return the first row per snapshot and non-null customer ID, with the attributes in a ``state`` struct."""
    deduplicated_df = deduplicate_customers(
        snapshots.filter("customer_id is not null"), within=["snapshot_id"]
    )
    return deduplicated_df.selectExpr(
        "snapshot_id", "customer_id", f"{_STATE_EXPR} as state"
    )


def merge_into_master(
    master: DataFrame, snapshots: DataFrame, latest_id: str
) -> DataFrame:
    """Upsert snapshots into the master table. ``latest_id`` is the newest snapshot ID across all merges.

    The row from the newest snapshot always takes precedence, so merging is idempotent and order-independent.
    """
    existing_df = master.selectExpr(
        "customer_id",
        f"{_STATE_EXPR} as state",
        "first_snapshot",
        "last_snapshot",
        "0L as row_no",
    )
    incoming_df = snapshots.filter("customer_id is not null").selectExpr(
        "customer_id",
        f"{_STATE_EXPR} as state",
        "snapshot_id as first_snapshot",
        "snapshot_id as last_snapshot",
        "row_no",
    )
    merged_df = (
        existing_df.unionByName(incoming_df)
        .groupBy("customer_id")
        .agg(
            # Bitwise NOT reverses the order of row_no, so max_by picks the first row within a snapshot.
            F.expr("max_by(state, struct(last_snapshot, ~row_no)) as state"),
            F.expr("min(first_snapshot) as first_snapshot"),
            F.expr("max(last_snapshot) as last_snapshot"),
        )
    )
    is_present = (F.col("last_snapshot") == latest_id).alias("is_present")
    return merged_df.select(
        "customer_id", "state.*", "first_snapshot", "last_snapshot", is_present
    )


def build_scd2_history(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per customer and run of consecutive snapshots with unchanged attributes."""
    snapshot_ids = snapshots.select("snapshot_id").distinct()
    next_snapshot_ids = materialize(
        snapshot_ids.withColumn(
            "next_id", F.lead("snapshot_id").over(Window.orderBy("snapshot_id"))
        )
    )
    # A customer has at most one row per snapshot here, so the window partitions are small.
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_id")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = (
        lookup_join(get_customer_states(snapshots), next_snapshot_ids, "snapshot_id")
        .withColumns(
            {
                "previous_state": F.lag("state").over(customer_window),
                "previous_end": F.lag("next_id").over(customer_window),
                "last_end": F.last("next_id").over(unbounded_window),
            }
        )
        .filter("previous_end is distinct from snapshot_id or previous_state != state")
    )
    valid_to = F.coalesce(F.lead("previous_end").over(customer_window), "last_end")
    return interval_starts.select(
        "customer_id",
        "state.*",
        F.col("snapshot_id").alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def diff_snapshots(
    snapshots: DataFrame, old_id: str | None, new_id: str | None
) -> DataFrame:
    """Return the customers added, removed or changed between two snapshots."""

    def select_states(snapshot_id: str | None, state_col: str) -> DataFrame:
        snapshot_df = snapshots.filter(
            (F.col("snapshot_id") == snapshot_id) & F.isnotnull("customer_id")
        )
        return deduplicate_customers(snapshot_df).selectExpr(
            "customer_id", f"{_STATE_EXPR} as {state_col}"
        )

    changed_col_exprs = ", ".join(
        f"if(before.{name} <=> after.{name}, null, '{name}')"
        for name in CUSTOMER_ATTRIBUTES
    )
    joined_df = select_states(old_id, "before").join(
        select_states(new_id, "after"), "customer_id", "full"
    )
    return joined_df.filter("before is distinct from after").select(
        "customer_id",
        F.lit(old_id).cast("string").alias("old_snapshot"),
        F.lit(new_id).cast("string").alias("new_snapshot"),
        F.expr(
            "case when before is null then 'added' when after is null then 'removed' else 'changed' end"
        ).alias("change_kind"),
        F.expr(
            f"if(before is null or after is null, array(), array_compact(array({changed_col_exprs}))) as changed_columns"
        ),
    )


def compute_population_drift(
    snapshots: DataFrame,
    baseline_id: str | None,
    columns: Sequence[str] = DRIFT_COLUMNS,
) -> DataFrame:
    """Compute the population stability index (PSI) of each column in each snapshot against a baseline snapshot.

    Bin edges are the baseline's exact deciles, with an extra bin for nulls. Additive smoothing of 0.5
    per bin keeps the PSI finite when a bin is empty.
    """
    is_baseline = F.col("snapshot_id") == baseline_id
    deciles = order_statistics(
        snapshots.filter(is_baseline),
        columns,
        lambda n: [(k * n - 1) // DRIFT_BINS for k in range(1, DRIFT_BINS)],
    )
    bin_exprs = []
    for name, (_, bin_edges) in deciles.items():
        bin_index_expr = (
            " + ".join(f"int(`{name}` > {edge!r})" for edge in bin_edges) or "0"
        )
        bin_exprs.append(
            f"if(`{name}` is null, {DRIFT_BINS}, {bin_index_expr}) as `{name}`"
        )
    proportion_exprs = ", ".join(
        f"(count_if(bin = {index}) + 0.5D) / (count(*) + {(DRIFT_BINS + 1) / 2}D)"
        for index in range(DRIFT_BINS + 1)
    )
    histograms = (
        snapshots.selectExpr("snapshot_id", *bin_exprs)
        .unpivot("snapshot_id", list(columns), "column_name", "bin")
        .groupBy("snapshot_id", "column_name")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr(f"array({proportion_exprs}) as shares"),
        )
    )
    baseline_proportions = F.max(F.when(is_baseline, F.col("shares"))).over(
        Window.partitionBy("column_name")
    )
    psi_expr = "aggregate(zip_with(shares, baseline, (s, b) -> (s - b) * ln(s / b)), 0D, (sum, term) -> sum + term)"
    comparison_df = histograms.withColumn("baseline", baseline_proportions).filter(
        ~is_baseline
    )
    return comparison_df.selectExpr(
        "snapshot_id", "column_name", "row_count", f"{psi_expr} as psi"
    )
