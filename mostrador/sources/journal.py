"""Append-only warehouse metadata: the gold table versions in each release, and data quality rule revisions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from mostrador.entities import Entity
from mostrador.operators.quality import Rule, Severity
from mostrador.sources.storage import Location
from mostrador.sources.warehouse import Warehouse


class Journal:
    """An append-only log of JSON files named `<kind>-<number>`, numbered from 1. A single rename commits an entry."""

    def __init__(self, folder: Location, kind: str):
        self._folder = folder
        self._kind = kind

    def last(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        return max(self._folder.numbered(self._kind), default=0)

    def read(self, number: int | None = None) -> Any:
        """Read the given entry, defaulting to the latest. Return None for entry number 0."""
        number = self.last() if number is None else number
        return (
            json.loads((self._folder / f"{self._kind}-{number}").read_text())
            if number > 0
            else None
        )

    def add(self, entry: Any) -> int:
        """Append an entry and return its number. If two writers race, one fails with `FileExistsError`."""
        number = self.last() + 1
        if not self._folder.add_file(
            f"{self._kind}-{number}", json.dumps(entry, indent=2)
        ):
            raise FileExistsError(
                f"{self._kind} {number} exists in {self._folder}; is another update running?"
            )
        return number


def releases(warehouse: Warehouse) -> Journal:
    """Return the star schema's release journal. Each release maps table names to the versions served to readers."""
    return Journal(warehouse.root / "releases", "release")


def rules_from_json(entries: Sequence[dict]) -> tuple[Rule, ...]:
    """Parse rules from JSON objects with a `name`, a SQL `condition` and a `severity`."""
    return tuple(
        Rule(entry["name"], entry["condition"], Severity(entry["severity"]))
        for entry in entries
    )


class RuleRevisionStore:
    """Revision history of a silver table's data quality rules. Revision 0 is the rule set declared on the entity."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._declared = entity.rules
        self._journal = Journal(warehouse.root / "rules" / entity.name, "revision")

    def current(self) -> tuple[int, tuple[Rule, ...]]:
        """Return the latest revision number and its rules."""
        revision = self._journal.last()
        return revision, (
            rules_from_json(self._journal.read(revision))
            if revision
            else self._declared
        )

    def revise(self, rules: Sequence[Rule]) -> int:
        """Store `rules` as the next revision and return its number."""
        return self._journal.add([asdict(rule) for rule in rules])
