"""Select the tables to sync using glob patterns."""

from collections.abc import Sequence
from dataclasses import dataclass

from instep.functions.text import matches_glob
from instep.model import TableSpec, get_ancestors


@dataclass(frozen=True)
class Selection:
    """A filter for tables that match a glob in `tables` and none in `skip_tables`.

    With `dependents`, including or excluding a table also applies to all its descendants.
    """

    tables: Sequence[str] = ("*",)
    skip_tables: Sequence[str] = ()
    dependents: bool = False

    def pick(self, specs: Sequence[TableSpec]) -> list[TableSpec]:
        """Return the selected specs. Raise if there are none, as the globs are likely wrong."""

        def matches(spec: TableSpec, globs: Sequence[str]) -> bool:
            candidates = (
                [spec, *get_ancestors(spec.name, specs)] if self.dependents else [spec]
            )
            return any(matches_glob(candidate.name, globs) for candidate in candidates)

        selected = [
            s
            for s in specs
            if matches(s, self.tables) and not matches(s, self.skip_tables)
        ]
        if not selected:
            raise ValueError(f"{self} chooses no table")
        return selected


ALL_TABLES = Selection()
