"""Parsing, validation and delivery status for raw CSV files from branch systems, stored as one row per line.

Files are never collected in one place. Each header is reduced to one small metadata row, which is
joined to the file's lines across partitions.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from holdfast.functions.csv_fields import (
    field_text,
    parse_field,
    matches_field_types,
    split_line,
    try_parse_value,
)
from holdfast.functions.dates import timestamp_literal
from holdfast.operators.joins import lookup_join
from holdfast.operators.quality import NEGATIVE_INCOME_MESSAGE, WRONG_TYPE_MESSAGE
from holdfast.runtime import materialize, union_all
from holdfast.schemas import (
    BIGINT,
    CUSTOMERS,
    ENTITIES,
    STRING,
    TIMESTAMP,
    Entity,
    field_types,
)
from holdfast.settings import FAILED, SKIPPED, SUCCESS, version_id

LANDED = "landed"
QUARANTINE = "quarantine"

FILE = ["delivery_id", "entity"]
INTEGER_COLUMNS = ("age", "income", "churn")

_IS_RECORD = "line_no > 1 and line != ''"


def get_files_with_valid_header(lines: DataFrame) -> DataFrame:
    """Return the keys of files whose first line matches their entity's declared header."""
    header_matches = " or ".join(
        f"entity = '{entity.name}' and line = '{entity.header}'" for entity in ENTITIES
    )
    return lines.filter(f"line_no = 1 and ({header_matches})").select(*FILE)


def parse_lines(
    lines: DataFrame, entity: Entity, valid_files: DataFrame, other_files: bool = True
) -> DataFrame:
    """Parse an entity's records, returning typed values where ``status`` is 'ok' and the raw line otherwise.

    The status identifies the first failed check: 'header' for files not in ``valid_files``, 'shape' for
    malformed quoting or a wrong field count, and 'type' for a value that doesn't match its column type.
    If ``other_files`` is false, files not in ``valid_files`` are dropped. ``valid_files`` should be materialized.
    """
    entity_filter = f"entity = '{entity.name}'"
    records = lookup_join(
        lines.filter(f"{entity_filter} and {_IS_RECORD}"),
        valid_files.filter(entity_filter).selectExpr(
            "delivery_id", "true as has_header"
        ),
        "delivery_id",
        "left" if other_files else "inner",
    )
    status = (
        F.when(F.isnull("has_header"), "header")
        .when(F.col("fits"), "ok")
        .when(
            matches_field_types(F.col("line"), [STRING] * len(entity.file_schema)),
            "type",
        )
        .otherwise("shape")
    )
    parsed = _with_typed_columns(records, field_types(entity.file_schema)).withColumn(
        "status", status
    )
    return parsed.selectExpr(
        "delivery_id",
        "line_no",
        "status",
        *[
            f"if(status = 'ok', {name}, null) as {name}"
            for name in entity.file_schema.names
        ],
        "if(status = 'ok', null, line) as line",
        f"if(status = 'ok', '{LANDED}', '{QUARANTINE}') as destination",
    )


def _with_typed_columns(
    records: DataFrame, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Parse each line into typed columns and add a ``fits`` flag for whether it matches the schema."""
    line = F.col("line")
    fields = {name: F.get("fields", index) for index, name in enumerate(column_types)}
    matches_schema = F.isnotnull("fields")
    for name, data_type in column_types.items():
        if data_type == TIMESTAMP:
            # A timestamp can be well-formed but invalid, such as 30 February.
            matches_schema &= F.isnotnull(name) | field_text(fields[name]).isNull()
    return (
        records.withColumn(
            "fields",
            F.when(
                matches_field_types(line, list(column_types.values())), split_line(line)
            ),
        )
        .withColumns(
            {
                name: parse_field(fields[name], data_type)
                for name, data_type in column_types.items()
            }
        )
        .withColumn("fits", matches_schema)
    )


def compute_file_outcomes(lines: DataFrame) -> DataFrame:
    """Return the status of each delivery's three files. They land in order until one lacks a valid header."""
    header_checks = ", ".join(f"any(entity <=> '{entity.name}')" for entity in ENTITIES)
    deliveries = (
        union_all([lines.select("delivery_id"), get_files_with_valid_header(lines)])
        .groupBy("delivery_id")
        .agg(
            F.expr(
                f"array_position(array({header_checks}, false), false) - 1 as landed_files"
            )
        )
    )
    files = deliveries.select(
        "*",
        F.posexplode(F.lit([entity.name for entity in ENTITIES])).alias(
            "index", "entity"
        ),
    )
    status = f"""case when index < landed_files then '{LANDED}'
        when index = landed_files then '{FAILED}' else '{SKIPPED}' end"""
    return files.selectExpr(
        *FILE, f"{status} as status", f"landed_files = {len(ENTITIES)} as versioned"
    )


def with_stored_counts(
    outcomes: DataFrame, stored_lines: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each file's landed row count, landed bytes and rejected row count from each entity's stored lines."""
    part_columns = [*FILE, "destination", "_metadata.file_name", "_metadata.file_size"]
    lines = union_all(
        df.withColumn("entity", F.lit(name)).select(*part_columns)
        for name, df in stored_lines.items()
    )
    part_files = lines.groupBy(*lines.columns).agg(F.count("*").alias("rows"))
    counts = part_files.groupBy(*FILE).agg(
        F.expr(f"sum(if(destination = '{LANDED}', rows, 0)) as landed_rows"),
        F.expr(f"sum(if(destination = '{LANDED}', file_size, 0)) as landed_bytes"),
        F.expr(f"sum(if(destination = '{QUARANTINE}', rows, 0)) as rejected_rows"),
    )
    return outcomes.join(counts, FILE, "left").fillna(
        0, ["landed_rows", "landed_bytes", "rejected_rows"]
    )


def compute_delivery_outcomes(files: DataFrame) -> DataFrame:
    """Aggregate file outcomes and counts into one row per delivery, with its status, totals and any error."""
    return files.groupBy("delivery_id").agg(
        F.expr(f"if(every(versioned), '{SUCCESS}', '{FAILED}') as status"),
        F.expr(f"count_if(status = '{LANDED}') as files_ingested"),
        F.expr("sum(landed_rows) as landed_rows"),
        F.expr("sum(rejected_rows) as rejected_rows"),
        F.expr(
            f"'No ' || max(if(status = '{FAILED}', entity, null)) || ' file with the declared header' as error"
        ),
    )


def build_delivery_versions(
    files: DataFrame, folders: Mapping[str, str], flow_id: int, run_time: datetime
) -> DataFrame:
    """Build a version record for each complete delivery from its file outcomes and counts.

    The record lists each file's partition path under its entity's folder. The path is null if no rows landed.
    """

    def build_file_entry(entity: str, folder: str) -> Column:
        path = F.concat(
            F.lit(f"{folder}/delivery_id="),
            "delivery_id",
            F.lit(f"/destination={LANDED}"),
        )
        return F.struct(
            F.lit(entity).alias("type"),
            F.when(F.expr(f"any(entity = '{entity}' and landed_rows > 0)"), path).alias(
                "path"
            ),
            F.expr(f"max(if(entity = '{entity}', landed_bytes, null)) as size"),
        )

    file_entries = [
        build_file_entry(entity, folder) for entity, folder in folders.items()
    ]
    complete_deliveries = (
        files.filter("versioned")
        .groupBy("delivery_id")
        .agg(F.array(*file_entries).alias("files"))
    )
    return complete_deliveries.select(
        F.lit(flow_id).cast("long").alias("flow_id"),
        F.expr(f"'{version_id(run_time)}_' || delivery_id as version_id"),
        timestamp_literal(run_time).alias("created_at"),
        F.expr("'Delivery ' || delivery_id as description"),
        "files",
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report missing, unexpected and moved columns in each file's header, with the number of affected records."""
    lines = lines.filter(F.col("entity").isin([entity.name for entity in ENTITIES]))
    declared_headers = F.create_map(
        *[F.lit(text) for entity in ENTITIES for text in (entity.name, entity.header)]
    )
    headers = (
        lines.filter("line_no = 1")
        .withColumn("declared", declared_headers[F.col("entity")])
        .filter("line != declared")
    )
    header_columns = headers.selectExpr(
        *FILE, "stack(2, true, declared, false, line) as (is_declared, header)"
    ).selectExpr(
        *FILE,
        "is_declared",
        "posexplode(split(header, ',', -1)) as (index, column_name)",
    )
    positions = header_columns.groupBy(*FILE, "column_name").agg(
        F.expr("min(if(is_declared, index + 1, null)) as declared_position"),
        F.expr("min(if(is_declared, null, index + 1)) as found_position"),
    )
    record_counts = (
        lines.filter(_IS_RECORD).groupBy(*FILE).agg(F.count("*").alias("records"))
    )
    drift_type = """case when found_position is null then 'missing'
        when declared_position is null then 'unexpected' else 'moved' end"""
    return (
        positions.filter("declared_position is distinct from found_position")
        .join(record_counts, FILE, "left")
        .selectExpr(
            *FILE,
            "column_name",
            f"{drift_type} as drift",
            "declared_position",
            "found_position",
            "coalesce(records, 0) as lines_affected",
        )
    )


def check_customer_files(lines: DataFrame) -> DataFrame:
    """Report data quality issues for each customers file, resolving columns by name from its own header."""
    lines = lines.filter(f"entity = '{CUSTOMERS.name}'")
    headers = lines.filter("line_no = 1").withColumn(
        "names", F.transform(split_line(F.col("line")), field_text)
    )
    layouts = materialize(
        headers.selectExpr(
            "delivery_id",
            "array_size(names) as width",
            *[
                f"int(array_position(names, '{name}')) - 1 as {name}_index"
                for name in INTEGER_COLUMNS
            ],
        )
    )
    parsed = (
        lookup_join(lines, layouts, "delivery_id", "left")
        .withColumn("fields", split_line(F.col("line")))
        .withColumn(
            "record",
            F.expr(f"if({_IS_RECORD} and array_size(fields) = width, fields, null)"),
        )
        .withColumns(
            {
                f"text_{name}": field_text(F.get("record", f"{name}_index"))
                for name in INTEGER_COLUMNS
            }
        )
        .withColumns(
            {
                name: try_parse_value(F.col(f"text_{name}"), BIGINT)
                for name in INTEGER_COLUMNS
            }
        )
    )
    counts = parsed.groupBy("delivery_id").agg(
        F.expr("count(record) as total_records"),
        F.expr("count_if(income < 0) as negative_incomes"),
        *[
            F.expr(f"count(text_{name}) - count({name}) as bad_{name}")
            for name in INTEGER_COLUMNS
        ],
    )
    issues = {
        f"bad_{name}": WRONG_TYPE_MESSAGE.format(name) for name in INTEGER_COLUMNS
    }
    issues["negative_incomes"] = NEGATIVE_INCOME_MESSAGE
    return counts.select(
        "delivery_id",
        "total_records",
        F.expr(" + ".join(f"bad_{name}" for name in INTEGER_COLUMNS)).alias(
            "bad_values"
        ),
        F.array_compact(
            F.array(
                *[F.when(F.col(name) > 0, message) for name, message in issues.items()]
            )
        ).alias("issues"),
    ).withColumn("passed", F.size("issues") == 0)
