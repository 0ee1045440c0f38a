"""Stages of the daily job. Each stage operates on a workspace and persists its output for downstream stages.

A scheduler can run them as separate tasks; ``holdfast.plans.daily`` runs them end to end.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.filesystem import HadoopPath
from holdfast.models.forest import DEFAULT_FOREST_PARAMS, ForestShape
from holdfast.models.training import fit_models, hold_out, index_of_best, measure
from holdfast.operators.evaluation import METRICS
from holdfast.operators.features import build_features
from holdfast.operators.health import WARNING, flow_summary, stage_report
from holdfast.operators.quality import QUALITY_GATE_RULES, Rule, validate_extracts
from holdfast.operators.risk import score_measures
from holdfast.operators.versions import (
    DAILY_DESCRIPTION,
    count_versions,
    build_version_report,
)
from holdfast.runtime import run_concurrently, create_local_df
from holdfast.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMERS,
    DOUBLE,
    ENTITIES,
    MALFORMED_RECORDS_SCHEMA,
    SCORES_SCHEMA,
    STRING,
    schema,
)
from holdfast.settings import (
    INFERENCE,
    INGESTION,
    MONITORING,
    REPORTING,
    TRAINING,
    VERSIONING,
    run_id,
    version_id,
)
from holdfast.sources.extracts import Source, read_extracts
from holdfast.sources.tables import has_table
from holdfast.sources.text_files import MALFORMED_REASON
from holdfast.storage.stage_log import StageAttempt
from holdfast.storage.workspace import Workspace

TUNED_FOREST = "tuned_forest"

LANDING_REPORT_SCHEMA = schema(
    entity=STRING, landed_rows=BIGINT, quarantined_rows=BIGINT
)
QUALITY_REPORT_SCHEMA = schema(snapshot_id=STRING, item=STRING, result=BIGINT)
QUALITY_ISSUES_SCHEMA = schema(position=BIGINT, issue=STRING)
MODEL_REPORT_SCHEMA = schema(
    model_name=STRING,
    feature_rows=BIGINT,
    train_rows=BIGINT,
    test_rows=BIGINT,
    **dict.fromkeys(METRICS, DOUBLE),
    is_best=BOOLEAN,
)

_logger = logging.getLogger(__name__)


class ValidationFailed(ValueError):
    """Raised when a snapshot has blocking quality issues or has not been validated."""


class NoCustomersScored(ValueError):
    """Raised when inference finds no customers to score."""


def ingest(workspace: Workspace, source: Source, run_time: datetime) -> DataFrame:
    """Land the three extracts unchanged, record them as the current data version, and return that version.

    If an entity fails, the stage aborts without recording a version. Landed snapshots are never
    overwritten, so a retry resumes where the previous attempt stopped. Malformed CSV records are
    quarantined, and the ``landing`` report counts the landed and quarantined rows.
    """
    snapshot_id = run_id(run_time)
    with workspace.log.stage(INGESTION, run_time) as attempt:
        files = []
        for entity in ENTITIES:
            snapshots = workspace.snapshots(entity)
            if snapshot_id not in snapshots.folders():
                extract_df = source(entity)
                if MALFORMED_REASON in extract_df.columns:
                    malformed_df = extract_df.filter(
                        F.isnotnull(MALFORMED_REASON)
                    ).select(*MALFORMED_RECORDS_SCHEMA.names)
                    workspace.quarantine(entity).replace(snapshot_id, malformed_df)
                    extract_df = extract_df.filter(F.isnull(MALFORMED_REASON)).drop(
                        *MALFORMED_RECORDS_SCHEMA.names
                    )
                snapshots.replace(snapshot_id, extract_df)
            snapshot_path = snapshots.folders()[snapshot_id]
            files.append(
                (
                    entity.name,
                    snapshot_path,
                    HadoopPath(workspace.spark, snapshot_path).size(),
                )
            )
        _write_landing_report(workspace, snapshot_id)
        attempt.note(version_id=version_id(run_time), files_ingested=len(files))
        return workspace.manifest.record(
            workspace.flow_id, run_time, DAILY_DESCRIPTION, files
        )


def validate(
    workspace: Workspace,
    extracts: Mapping[str, DataFrame],
    snapshot_id: str,
    run_time: datetime,
    rules: Sequence[Rule] = QUALITY_GATE_RULES,
) -> DataFrame:
    """Write and return a snapshot's quality report, and persist its issues for ``require_valid``."""
    spark = workspace.spark
    report = validate_extracts(
        extracts, run_time, rules, _read_quarantined_records(workspace, snapshot_id)
    )
    report_df = create_local_df(
        spark, [(snapshot_id, *item) for item in report.items()], QUALITY_REPORT_SCHEMA
    )
    stored_df = workspace.report("quality").replace(snapshot_id, report_df)
    workspace.report("quality_issues").replace(
        snapshot_id,
        create_local_df(spark, enumerate(report.issues), QUALITY_ISSUES_SCHEMA),
    )
    for issue in report.issues:
        _logger.warning("Snapshot %s fails validation: %s", snapshot_id, issue)
    return stored_df


def require_valid(workspace: Workspace, snapshot_id: str) -> None:
    """Enforce the quality gate for downstream stages: raise unless the snapshot was validated without issues."""
    issues_table = workspace.report("quality_issues", QUALITY_ISSUES_SCHEMA)
    if snapshot_id not in issues_table.folders():
        raise ValidationFailed(f"Snapshot {snapshot_id} has not been validated.")
    _raise_on_issues(
        snapshot_id,
        [issue for _, issue in sorted(issues_table.read(snapshot_id).collect())],
    )


def read_validated_extracts(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> list[DataFrame]:
    """Read the extracts for feature publishing or training. Landed snapshots must pass the quality gate first.

    An unvalidated snapshot is checked here against the default rules, without writing a report.
    """
    workspace = Workspace(spark, data_dir)
    if (
        not has_table(spark, data_dir, CUSTOMERS.table)
        and workspace.snapshots(CUSTOMERS).exists()
    ):
        latest_id = max(workspace.snapshots(CUSTOMERS).folders())
        if latest_id in workspace.report("quality_issues").folders():
            require_valid(workspace, latest_id)
        else:
            extracts = {CUSTOMERS.name: workspace.snapshots(CUSTOMERS).read(latest_id)}
            _raise_on_issues(
                latest_id,
                validate_extracts(
                    extracts,
                    run_time,
                    QUALITY_GATE_RULES,
                    _read_quarantined_records(workspace, latest_id),
                ).issues,
            )
    return read_extracts(spark, data_dir)


def resolve_forest_shape(
    workspace: Workspace, forest_params: ForestShape | None
) -> ForestShape:
    """Return the given hyperparameters, falling back to those of the latest tuned forest and then to the defaults."""
    experiment = workspace.experiment(TUNED_FOREST)
    return forest_params or (
        experiment.load().shape if experiment.exists() else DEFAULT_FOREST_PARAMS
    )


def publish_features(
    workspace: Workspace, extracts: Sequence[DataFrame], run_time: datetime
) -> DataFrame:
    """Build features from customers, transactions and tickets, and publish them as the feature store's current table."""
    return workspace.features.publish(
        run_id(run_time), build_features(*extracts, run_time)
    )


def train(
    workspace: Workspace,
    run_time: datetime,
    attempt: StageAttempt,
    forest_params: ForestShape | None = None,
) -> DataFrame:
    """Fit both models on a run's stored features, save them with the best one marked, and return the evaluation report."""
    spark = workspace.spark
    features_df = workspace.features.history.read(run_id(run_time))
    holdout, feature_row_count = run_concurrently(
        spark, lambda: hold_out(features_df), features_df.count
    )
    models = fit_models(holdout.train, resolve_forest_shape(workspace, forest_params))
    model_metrics = measure(models, holdout.test)
    best_index = index_of_best(model_metrics)
    row_counts = (feature_row_count, holdout.train_count, holdout.test_count)
    report_rows = [
        (
            model.name,
            *row_counts,
            *[metrics[name] for name in METRICS],
            index == best_index,
        )
        for index, (model, metrics) in enumerate(zip(models, model_metrics))
    ]
    workspace.models.save(run_id(run_time), models, models[best_index])
    report_df = workspace.report("models").replace(
        run_id(run_time), create_local_df(spark, report_rows, MODEL_REPORT_SCHEMA)
    )
    attempt.note(
        features_count=len(features_df.columns),
        training_samples=holdout.train_count + holdout.test_count,
        best_model=models[best_index].name,
        best_auc_score=model_metrics[best_index]["auc_score"],
        best_accuracy=model_metrics[best_index]["accuracy"],
    )
    return report_df


def prepare_and_train(
    workspace: Workspace,
    extracts: Sequence[DataFrame],
    run_time: datetime,
    forest_params: ForestShape | None = None,
) -> DataFrame:
    """Publish the features and train on them as a single logged stage."""
    with workspace.log.stage(TRAINING, run_time) as attempt:
        publish_features(workspace, extracts, run_time)
        return train(workspace, run_time, attempt, forest_params)


def infer(workspace: Workspace, run_time: datetime, trained_run_id: str) -> DataFrame:
    """Score a trained run's stored features with its best model and write the scores under the current run's ID."""
    with workspace.log.stage(INFERENCE, run_time) as attempt:
        model = workspace.models.load(trained_run_id)
        predictions_df = model.score(workspace.features.history.read(trained_run_id))
        scores_df = predictions_df.withColumn("model_name", F.lit(model.name)).select(
            *SCORES_SCHEMA.names
        )
        stored_df = workspace.scores.replace(run_id(run_time), scores_df)
        summary = stored_df.agg(*score_measures()).first()
        if not summary["customers_scored"]:
            raise NoCustomersScored(
                f"Run {run_id(run_time)} has no customers to score."
            )
        attempt.note(
            **summary.asDict(),
            inference_file=workspace.scores.folders()[run_id(run_time)],
        )
        return stored_df


def summarise_run(
    workspace: Workspace,
    flows_df: DataFrame,
    versions_df: DataFrame,
    stage_metrics_df: DataFrame,
    registry_df: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Write and return each flow's current data version, best model, feature registry statistics and health."""
    with workspace.log.stage(REPORTING, run_time) as attempt:
        summary_df = flow_summary(flows_df, versions_df, stage_metrics_df, registry_df)
        report_df, path = _write_report(workspace, "run_summary", run_time, summary_df)
        attempt.note_each(
            report_df.select("flow_id", "health_status"), report_path=path
        )
        return report_df


def summarise_health(
    workspace: Workspace,
    flows_df: DataFrame,
    stage_metrics_df: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Write and return health metrics per flow and stage, and write one alert for each flow in warning status."""
    with workspace.log.stage(MONITORING, run_time) as attempt:
        report_df, path = _write_report(
            workspace, "monitoring", run_time, stage_report(flows_df, stage_metrics_df)
        )
        health_df = report_df.select(
            "flow_id", "health_status", "success_rate"
        ).distinct()
        alerts_df, alerts_path = _write_report(
            workspace,
            "alerts",
            run_time,
            health_df.filter(f"health_status = '{WARNING}'"),
        )
        if not alerts_df.isEmpty():
            _logger.warning("Some flows are in poor health; see %s", alerts_path)
        attempt.note_each(health_df, report_path=path)
        return report_df


def summarise_versions(
    workspace: Workspace, versions_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Write the report of each flow's latest versions, prune the manifest, and return the report with retained counts."""
    with workspace.log.stage(VERSIONING, run_time) as attempt:
        report_df, path = _write_report(
            workspace, "versioning", run_time, build_version_report(versions_df)
        )
        retained_counts_df = count_versions(
            workspace.manifest.trim(versions=versions_df), "kept_versions"
        )
        if report_df.isEmpty():
            attempt.note(total_versions=0, report_path=path)
        else:
            flow_versions_df = report_df.select(
                "flow_id", "current_version", "total_versions"
            ).distinct()
            attempt.note_each(flow_versions_df, report_path=path)
        return report_df.join(retained_counts_df, "flow_id").select(
            *report_df.columns, "kept_versions"
        )


def _read_quarantined_records(
    workspace: Workspace, snapshot_id: str
) -> dict[str, DataFrame]:
    """Return the malformed records, keyed by entity name, for each entity whose snapshot came from CSV files."""
    tables = {entity.name: workspace.quarantine(entity) for entity in ENTITIES}
    return {
        name: table.read(snapshot_id)
        for name, table in tables.items()
        if snapshot_id in table.folders()
    }


def _write_landing_report(workspace: Workspace, snapshot_id: str) -> None:
    quarantined_dfs = _read_quarantined_records(workspace, snapshot_id)
    report_rows = [
        (
            entity.name,
            workspace.snapshots(entity).read(snapshot_id).count(),
            quarantined_dfs[entity.name].count(),
        )
        for entity in ENTITIES
        if entity.name in quarantined_dfs
    ]
    if report_rows:
        workspace.report("landing").replace(
            snapshot_id,
            create_local_df(workspace.spark, report_rows, LANDING_REPORT_SCHEMA),
        )


def _raise_on_issues(snapshot_id: str, issues: Sequence[str]) -> None:
    if issues:
        raise ValidationFailed(
            f"Snapshot {snapshot_id} failed validation: {'; '.join(issues)}"
        )


def _write_report(
    workspace: Workspace, name: str, run_time: datetime, df: DataFrame
) -> tuple[DataFrame, str]:
    report_table = workspace.report(name)
    return (
        report_table.replace(run_id(run_time), df),
        report_table.folders()[run_id(run_time)],
    )
