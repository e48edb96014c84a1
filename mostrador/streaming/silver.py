"""Silver layer: cast and deduplicate raw rows, then route them according to the data quality rules."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.entities import AUDIT_TIME, Entity
from mostrador.operators.quality import (
    Rule,
    RuleCounter,
    RuleViolationError,
    Severity,
    abort_on_violation,
    violates_rules,
    naming_violations,
)
from mostrador.plans.tables import bronze_spec, silver_spec
from mostrador.sources.journal import RuleRevisionStore
from mostrador.sources.storage import Location
from mostrador.sources.tables import (
    BATCH_COLUMN,
    PERIOD,
    AppendTable,
    TableSpec,
    period_partition,
)
from mostrador.sources.update_log import UpdateLog
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.incremental import deduplicate_against_history
from mostrador.streaming.subscriptions import subscribe_to_bronze
from mostrador.streaming.updates import run_update

log = logging.getLogger(__name__)

REJECTION_SEVERITIES = {"dropped": Severity.DROP, "set_aside": Severity.FAIL}

AdmissionFilter = Callable[[DataFrame], DataFrame]


class OnViolation(StrEnum):
    """How an update handles rows that violate a rule with `FAIL` severity."""

    STOP = "stop"
    """Fail without committing. Later updates read the same rows and also fail."""

    RECOVER = "recover"
    """Fail without committing, log the violated rule, then retry with the violating rows quarantined."""

    SET_ASIDE = "set-aside"
    """Quarantine the violating rows without failing first."""


def rejected_table_specs(entity: Entity) -> dict[str, TableSpec]:
    """Return the table specs for an entity's rejected rows, keyed by outcome: `dropped` and `set_aside`."""
    return {
        outcome: replace(
            silver_spec(entity),
            layer="quality",
            name=f"{entity.name}_{outcome}",
            comment=f"Distinct {entity.label} that broke a {severity} rule",
        )
        for outcome, severity in REJECTION_SEVERITIES.items()
    }


class SilverTable:
    """An entity's clean table and its tables of rejected rows.

    Together they store each distinct typed row exactly once, so an update can detect duplicates and count
    each row only once in the rule metrics. With `strict_types`, a value that cannot be cast fails the update
    instead of becoming null. The entity's default rules apply until `change_rules` stores new ones.
    """

    def __init__(
        self, warehouse: Warehouse, entity: Entity, strict_types: bool = False
    ):
        self._warehouse = warehouse
        self._entity = entity
        self._strict_types = strict_types
        self._log = UpdateLog(warehouse)
        self._rule_book = RuleRevisionStore(warehouse, entity)
        self.table = AppendTable(warehouse, silver_spec(entity))
        self._load_rules()

    def _load_rules(self) -> None:
        self._revision, self.rules = self._rule_book.current()
        severities = {rule.severity for rule in self.rules}
        root = self._warehouse.root
        self.rejected = {
            outcome: AppendTable(self._warehouse, spec)
            for outcome, spec in rejected_table_specs(self._entity).items()
            if REJECTION_SEVERITIES[outcome] in severities
            or (root / spec.layer / spec.name).exists()
        }
        # The clean table is always committed last, so its commit marks the whole change as complete.
        self._tables = {**self.rejected, "kept": self.table}

    def follow_bronze(
        self,
        on_violation: OnViolation = OnViolation.STOP,
        admit: AdmissionFilter | None = None,
    ) -> None:
        """Process the rows appended to the entity's bronze table since the last update."""
        subscription = subscribe_to_bronze(
            self._warehouse, self._entity, self.table.spec
        )
        if subscription.is_behind():
            with subscription as raw_stream:
                self.update(raw_stream, on_violation, admit)
        else:
            self._adopt_newest_rules(on_violation)

    def update(
        self,
        raw_stream: DataFrame,
        on_violation: OnViolation = OnViolation.STOP,
        admit: AdmissionFilter | None = None,
    ) -> None:
        """Process the raw rows that arrived on the stream since the last update, optionally filtered by `admit`."""
        stream = raw_stream if admit else raw_stream.select(*self._entity.fields)

        def run_stream(quarantine: bool) -> None:
            def commit_batch(raw_df: DataFrame, batch_id: int) -> None:
                self._commit(admit(raw_df) if admit else raw_df, batch_id, quarantine)

            run_update(stream, self.table, commit_batch)

        self._adopt_newest_rules(on_violation)
        self._attempt(run_stream, on_violation)

    def append(
        self,
        raw_df: DataFrame,
        batch_id: int,
        on_violation: OnViolation = OnViolation.STOP,
    ) -> None:
        """Process one delivery without a stream. Batch ids must increase; an already committed id is skipped."""
        if self.table.checkpoint.exists():
            raise ValueError(
                f"{self.table.name} is fed by a stream, which numbers its batches itself"
            )
        self.table.claim("numbered deliveries")
        if not self.table.has(batch_id) and any(
            committed_id > batch_id for committed_id in self.table.numbers()
        ):
            raise ValueError(
                f"Delivery {batch_id} comes after a higher one in {self.table.name}"
            )
        self._adopt_newest_rules(on_violation)
        self._attempt(
            lambda quarantine: self._commit(raw_df, batch_id, quarantine), on_violation
        )

    def change_rules(
        self, rules: Sequence[Rule], on_violation: OnViolation = OnViolation.STOP
    ) -> None:
        """Revalidate the full bronze history against `rules`, and store them for all later updates.

        Rows may move between the clean and rejected tables. The checkpoint is preserved, so the next update reads only
        new data. Nothing changes if the rules cannot be evaluated, abort on a row, or are already in effect.
        """
        if len({rule.name for rule in rules}) < len(rules):
            raise ValueError("Each rule needs a name of its own")
        if (
            self.table.numbers()
            and not subscribe_to_bronze(
                self._warehouse, self._entity, self.table.spec
            ).exists()
        ):
            raise ValueError(
                f"{self.table.name} was not fed from bronze, so its history cannot be judged again"
            )
        if self._rule_book.current() != (self.table.revision(), tuple(rules)):
            self._attempt(
                lambda quarantine: self._rebuild(tuple(rules), quarantine), on_violation
            )

    def _adopt_newest_rules(self, on_violation: OnViolation) -> None:
        """Load any newly stored rules, and complete an interrupted rule change."""
        revision, rules = self._rule_book.current()
        if revision != self.table.revision():
            self.change_rules(rules, on_violation)
        elif revision != self._revision:
            self._load_rules()

    def _attempt(
        self, update_fn: Callable[[bool], None], on_violation: OnViolation
    ) -> None:
        try:
            update_fn(on_violation == OnViolation.SET_ASIDE)
        except RuleViolationError as violation:
            if on_violation == OnViolation.STOP:
                raise
            log.warning(
                "%s: %s; repeating the update with such rows set aside",
                self.table.name,
                violation,
            )
            update_fn(True)

    def _typed(
        self, raw_df: DataFrame, rules: Sequence[Rule], quarantine: bool
    ) -> DataFrame:
        typed_df = self._entity.typed(raw_df, strict=self._strict_types)
        return typed_df if quarantine else abort_on_violation(typed_df, rules)

    def _write_by_outcome(
        self, df: DataFrame, rules: Sequence[Rule], folder: Location
    ) -> dict:
        """Write deduplicated rows in one pass, partitioned by outcome, and return the rule counts."""
        outcome = (
            F.when(violates_rules(rules, Severity.FAIL), "set_aside")
            .when(violates_rules(rules, Severity.DROP), "dropped")
            .otherwise("kept")
        )
        counter = RuleCounter(rules)
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df = df.select(
            "*", outcome.alias("outcome"), period_partition(AUDIT_TIME)
        ).hint("rebalance", "outcome", PERIOD)
        self.table.write_files(counter.watch(df), folder, "outcome")
        return counter.counts()

    def _commit(self, raw_df: DataFrame, batch_id: int, quarantine: bool) -> None:
        if self.table.has(batch_id):
            return
        with self._warehouse.draft() as staging_dir, naming_violations():
            new_df = deduplicate_against_history(
                self._typed(raw_df, self.rules, quarantine),
                list(self._tables.values()),
                batch_id,
            )
            counts = self._write_by_outcome(new_df, self.rules, staging_dir / "rows")
            self._log.record(self.table.spec, batch_id, counts, self._revision)
            for outcome, table in self._tables.items():
                table.commit(staging_dir / "rows" / f"outcome={outcome}", batch_id)

    def _rebuild(self, rules: tuple[Rule, ...], quarantine: bool) -> None:
        """Rebuild all batches from bronze. Rows that the stream has not read yet will later be treated as duplicates."""
        batch_ids = sorted(
            {
                batch_id
                for table in self._tables.values()
                for batch_id in table.numbers()
            }
        )
        bronze_df = AppendTable(self._warehouse, bronze_spec(self._entity)).read()
        last_batch_id = max(batch_ids, default=-1)
        distinct_df = self._typed(
            bronze_df.filter(F.lit(bool(batch_ids))), rules, quarantine
        ).distinct()
        with self._warehouse.draft() as staging_dir, naming_violations():
            counts = self._write_by_outcome(
                distinct_df.withColumn(
                    BATCH_COLUMN, F.lit(last_batch_id).cast("bigint")
                ),
                rules,
                staging_dir / "rows",
            )
            self._rule_book.revise(rules)
            self._load_rules()
            self._log.record(self.table.spec, last_batch_id, counts, self._revision)
            for outcome, table in self._tables.items():
                table.commit_pack(
                    staging_dir / "rows" / f"outcome={outcome}",
                    batch_ids,
                    self._revision,
                )
