"""Stage metrics log used to evaluate the health of each flow."""

import json
import logging
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.ordering import get_max_value, with_row_index
from holdfast.runtime import create_local_df
from holdfast.schemas import STAGE_METRICS_SCHEMA
from holdfast.settings import FAILED, SUCCESS
from holdfast.storage.tables import MAX_LIVE_REVISIONS, Revision, Table

# Number of most recent log entries to retain per flow.
MAX_RETAINED_ENTRIES = 100

# Reader error messages that indicate file corruption rather than a storage access failure.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|ChecksumException|ParquetDecodingException|TProtocolException"
    "|FAILED_TO_UNCOMPRESS|PARSING_ERROR"
)

_logger = logging.getLogger(__name__)


class StageAttempt:
    """Collects the timing and details to log for a running stage."""

    def __init__(self, stage: str, started_at: datetime):
        self.stage = stage
        self.details: dict = {}
        self.outcomes: DataFrame | None = None
        self.order: Sequence[str] = ()
        self._started_at = started_at
        self._start = time.monotonic()

    def timing(self) -> tuple[datetime, float]:
        """Return the run's current logical time and the stage's elapsed seconds."""
        elapsed_seconds = time.monotonic() - self._start
        return self._started_at + timedelta(seconds=elapsed_seconds), elapsed_seconds

    def note(self, **details) -> None:
        """Add details to the stage's single log entry."""
        self.details.update(details)

    def note_each(
        self, outcomes_df: DataFrame, order: Sequence[str] = (), **details
    ) -> None:
        """Log one entry per row instead of a single entry. ``order`` lists the sort columns for rows within a flow.

        Each row must have a ``flow_id`` and may have a ``status``; all other columns are logged as details.
        """
        self.outcomes = outcomes_df.select(
            "*", *[F.lit(value).alias(name) for name, value in details.items()]
        )
        self.order = order


class StageLog:
    """Stores the most recent entries per flow, ordered by ``entry_id`` because timestamps are not monotonic.

    A corrupt log must never fail the job it monitors, so corrupt revisions are left in place and
    skipped with a warning. Storage access errors are still raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        flow_id: int = 1,
        max_entries: int = MAX_RETAINED_ENTRIES,
    ):
        self.table = Table(spark, path, STAGE_METRICS_SCHEMA, self._retained)
        self.flow_id = flow_id
        self.keep = max_entries
        self._opened = time.monotonic()

    def read(self) -> DataFrame:
        """Return the most recent entries for each flow, skipping corrupt revisions."""
        revisions = self.table.live()
        if revisions and not self._is_sound(revisions):
            corrupt_revisions = [
                revision for revision in revisions if not self._is_sound([revision])
            ]
            for revision in corrupt_revisions:
                _logger.warning(
                    "The log entries in %s are damaged; going on without them",
                    revision.folder,
                )
            revisions = [
                revision for revision in revisions if revision not in corrupt_revisions
            ]
        return self.table.rows_of(revisions)

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append entries with externally assigned IDs, deduplicate them, and return the updated log."""
        return self.table.replace(self._retained(self.read().unionByName(entries_df)))

    @contextmanager
    def stage(self, name: str, run_time: datetime) -> Iterator[StageAttempt]:
        """Time a block and log its outcome. An exception is logged once, with its message, and re-raised.

        Entries use the run's logical time, as data versions do, so the two also line up in backdated runs.
        """
        attempt = StageAttempt(
            name, run_time + timedelta(seconds=time.monotonic() - self._opened)
        )
        try:
            yield attempt
        except Exception as error:
            self._write_entry(attempt, FAILED, {"error": str(error)})
            raise
        if attempt.outcomes is None:
            self._write_entry(attempt, SUCCESS, attempt.details)
        else:
            self.table.write(self._entries(attempt))
        if len(self.table.live()) > MAX_LIVE_REVISIONS:
            self.table.replace(self.read())

    def _write_entry(self, attempt: StageAttempt, status: str, details: dict) -> None:
        """Write one entry, using its ID as the revision label so the next stage does not have to scan the log."""
        entry_id, (ended_at, duration_seconds) = self._next_id(), attempt.timing()
        entry = (
            entry_id,
            self.flow_id,
            ended_at,
            attempt.stage,
            duration_seconds,
            status,
            json.dumps(details),
        )
        self.table.write(
            create_local_df(self.table.spark, [entry], STAGE_METRICS_SCHEMA),
            str(entry_id),
        )

    def _entries(self, attempt: StageAttempt) -> DataFrame:
        ended_at, duration_seconds = attempt.timing()
        outcomes_df = attempt.outcomes
        order = attempt.order
        detail_columns = [
            name for name in outcomes_df.columns if name not in ("flow_id", "status")
        ]
        if order:
            indexed_df = with_row_index(outcomes_df, order, "_position")
        else:
            indexed_df = outcomes_df.withColumn(
                "_position", F.monotonically_increasing_id()
            )
        entries_df = indexed_df.select(
            F.expr(f"_position + {self._next_id()}L as entry_id"),
            F.expr("bigint(flow_id) as flow_id"),
            timestamp_literal(ended_at).alias("logged_at"),
            F.lit(attempt.stage).alias("stage"),
            F.lit(duration_seconds).alias("duration_seconds"),
            (
                "status"
                if "status" in outcomes_df.columns
                else F.lit(SUCCESS).alias("status")
            ),
            F.to_json(F.struct(*detail_columns)).alias("additional_info"),
        )
        return self._retained(entries_df) if order else entries_df

    def _next_id(self) -> int:
        revisions = self.table.live()
        last_id = revisions and (
            revisions[-1].label or get_max_value(self.read(), "entry_id")
        )
        return int(last_id or 0) + 1

    def _retained(self, entries_df: DataFrame) -> DataFrame:
        recency_rank = F.dense_rank().over(
            Window.partitionBy("flow_id").orderBy(F.desc("entry_id"))
        )
        return (
            entries_df.withColumn("age", recency_rank)
            .filter(f"age <= {self.keep}")
            .drop("age")
            .distinct()
        )

    def _is_sound(self, revisions: Sequence[Revision]) -> bool:
        stored_df = self.table.spark.read.schema(STAGE_METRICS_SCHEMA).parquet(
            *[revision.folder for revision in revisions]
        )
        try:
            stored_df.write.format("noop").mode("append").save()
        except Py4JJavaError as error:
            if not _CORRUPTION_ERROR_PATTERN.search(str(error)):
                raise
            return False
        return True
