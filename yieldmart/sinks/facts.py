"""The published fact table: an initial full load, then incremental daily loads that must pass a quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count

from yieldmart.functions.times import timestamp_literal
from yieldmart.operators.audit import is_expired
from yieldmart.operators.quality import QUALITY_GATE_RULES, evaluate_daily_quality_gate
from yieldmart.schemas import FACTS, PUBLISHED_FACTS, UPLOAD_AUDIT
from yieldmart.sinks.load_log import LoadLog
from yieldmart.sinks.warehouse import to_warehouse_rows
from yieldmart.sinks.workspace import Workspace

log = logging.getLogger(__name__)


class PublishedFacts:
    """The consumer-facing fact table, partitioned by day. Set ``test_table`` to use a separate test table."""

    def __init__(
        self,
        workspace: Workspace,
        test_table: bool = False,
        load_log: LoadLog | None = None,
    ) -> None:
        self._workspace = workspace
        self._load_log = None if test_table else load_log
        self.name = "test_facts" if test_table else "facts"
        self.table = workspace.published_by_day(self.name, PUBLISHED_FACTS)
        self.audit = workspace.state(f"{self.name}_audit", UPLOAD_AUDIT)

    def replace_all(self, facts: DataFrame) -> None:
        """Overwrite the whole table. ``facts`` must already be sorted or clustered by day."""
        self._workspace.define(self.name, FACTS)
        self.table.replace(to_warehouse_rows(facts))

    def replace_days(self, facts: DataFrame) -> None:
        """Overwrite only the day partitions present in ``facts``."""
        self._workspace.define(self.name, FACTS)
        self.table.replace_slices(to_warehouse_rows(facts))

    def append_days(
        self,
        facts: DataFrame,
        days: Sequence[date],
        now: datetime,
        dry_run: bool = False,
    ) -> list[dict]:
        """Append each of ``days`` that has facts, is not yet published and passes the quality gate.

        Returns the ``outcome`` for every requested day. All checks run before the first write, so
        nothing is appended if one of them raises.
        """
        requested_facts = facts.filter(col("day").isin(list(days)))
        gate_results = {
            result.day: result
            for result in evaluate_daily_quality_gate(requested_facts).collect()
        }
        accepted_days: list[date] = []
        outcomes = []
        for day in days:
            if day not in gate_results:
                outcomes.append({"day": day, "outcome": "no_facts"})
            elif day in accepted_days or self.table.has_slice(day):
                outcomes.append({"day": day, "outcome": "already_published"})
            else:
                outcomes.append(report_gate_result(gate_results[day]))
                if gate_results[day].accepted:
                    accepted_days.append(day)
        if not dry_run:
            for day in accepted_days:
                self.audit.mark(day.isoformat())
            if accepted_days:
                self.replace_days(facts.filter(col("day").isin(accepted_days)))
            self._record_uploads(now)
        return outcomes

    def log_uploads(self, facts: DataFrame, now: datetime) -> None:
        """Record published facts in the load log, if one is configured."""
        if self._load_log:
            self._load_log.record_first_uploads(facts, now)

    def _record_uploads(self, now: datetime) -> None:
        """Record the marked days that were published. Markers persist, so this also recovers an interrupted run."""
        marked_days = [date.fromisoformat(marker) for marker in self.audit.marks()]
        facts = self.table.read_slices(marked_days)
        if marked_days:
            self.log_uploads(facts, now)
        uploads = (
            facts.groupBy("day")
            .agg(count("*").alias("row_count"))
            .withColumn("loaded_at", timestamp_literal(now))
        )
        self.audit.replace(self.audit.read().filter(~is_expired(now)).union(uploads))


def report_gate_result(result: Row) -> dict:
    """Convert a day's quality gate result to a report entry and log any warnings."""
    reasons = {rule: result[rule] for rule in QUALITY_GATE_RULES if result[rule]}
    if result.size_warning:
        log.warning(
            "%s has an unusually %s number of facts: %d",
            result.day,
            result.size_warning,
            result.fact_rows,
        )
    if reasons:
        log.warning("%s is rejected: %s", result.day, reasons)
    return {
        "day": result.day,
        "outcome": "accepted" if result.accepted else "rejected",
        "rows": result.fact_rows,
        "size_warning": result.size_warning,
        "reasons": reasons,
    }
