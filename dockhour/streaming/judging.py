"""Evaluate forecasts exactly once, whether they arrive before or after their actuals."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dockhour.forecast.monitoring import get_evaluable_forecasts, compute_outcomes
from dockhour.literals import empty_table
from dockhour.operators.cleaning import drop_null_rows
from dockhour.schemas import EVENT_MONTH, INPUT_TABLES, KEY, PREDICTION, TARGET
from dockhour.sources.upsert import UpsertTable
from dockhour.streaming import totals

_FORECAST_COLUMNS = ["model_name", *KEY, PREDICTION]


class ErrorMonitor:
    """Maintain a daily error table at ``path`` and a queue of pending forecasts next to it.

    Each attempt first stores every queued forecast with its actual, if available, and then merges
    the matched forecasts into the error table under the attempt ID. Both steps are idempotent and
    safe to replay after an interruption, even if more actuals have landed in the meantime.
    """

    def __init__(self, path: str, panel: DataFrame):
        spark, self._panel = panel.sparkSession, panel
        self._no_forecasts = empty_table(spark, INPUT_TABLES["forecast_log"]).select(
            _FORECAST_COLUMNS
        )
        empty_queue = self._attempted("", self._no_forecasts)
        empty_errors = totals.daily_errors(totals.error_sums(empty_queue))
        self._queue = UpsertTable(spark, f"{path}.queue", empty_queue.schema, "part")
        self.errors = UpsertTable(spark, path, empty_errors.schema, EVENT_MONTH)

    def judge(self, attempt_id: str, forecasts: DataFrame) -> None:
        """Evaluate ``forecasts`` and all pending forecasts. Those without an actual stay queued."""
        self._count_matches()
        incoming = drop_null_rows(
            forecasts.select(_FORECAST_COLUMNS), [*KEY, PREDICTION]
        )
        self._queue.merge(
            attempt_id,
            touched=forecasts.sparkSession.range(1).toDF("part"),
            combine=lambda queued: self._attempted(
                attempt_id, incoming.union(_pending_forecasts(queued))
            ),
        )
        self._count_matches()

    def retry(self) -> None:
        """Evaluate the pending forecasts whose actuals have landed since the last attempt."""
        self._count_matches()
        pending = _pending_forecasts(self._queue.read())
        if not get_evaluable_forecasts(
            pending, compute_outcomes(pending, self._panel)
        ).isEmpty():
            self.judge(f"retry-{uuid.uuid4().hex}", self._no_forecasts)

    def _attempted(self, attempt_id: str, forecasts: DataFrame) -> DataFrame:
        joined = forecasts.join(
            compute_outcomes(forecasts, self._panel), list(KEY), "left"
        )
        return joined.withColumns({"attempt": lit(attempt_id), "part": lit(0)})

    def _count_matches(self) -> None:
        self._queue.recover()
        matched = drop_null_rows(self._queue.read(), [TARGET])
        if attempt_row := matched.select("attempt").first():
            sums = totals.error_sums(matched)
            self.errors.merge(
                attempt_row.attempt,
                touched=sums,
                combine=lambda existing: totals.daily_errors(
                    existing.select(sums.columns).union(sums)
                ),
            )


def _pending_forecasts(queued: DataFrame) -> DataFrame:
    return queued.filter(col(TARGET).isNull()).select(_FORECAST_COLUMNS)
