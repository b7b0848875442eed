"""Case conversion for columns and for strings nested in JSON columns."""

import json
from collections.abc import Sequence

from instep.frames import column
from instep.functions.json_paths import PathEdit, edit_paths
from instep.functions.text import convert_case, simple_case_table
from instep.model import Table
from instep.operators.columns import parse_column_targets


def uppercase(table: Table, columns: Sequence[str]) -> Table:
    """Uppercase string columns, entire JSON documents (keys included), or strings at JSON paths."""
    return _change_case(table, columns, upper=True)


def lowercase(table: Table, columns: Sequence[str]) -> Table:
    """Lowercase string columns, entire JSON documents (keys included), or strings at JSON paths."""
    return _change_case(table, columns, upper=False)


def _change_case(table: Table, columns: Sequence[str], upper: bool) -> Table:
    column_names, paths_by_column = parse_column_targets(table.spec, columns)
    if unsupported := [
        name
        for name in column_names
        if table.spec[name].data_type not in ("utf8", "json")
    ]:
        raise ValueError(
            f"cannot change the case of {', '.join(unsupported)}: not string or JSON"
        )
    case_table = simple_case_table(upper)

    def convert_json_string(raw: str) -> str:
        if raw[0] != '"':
            return raw
        original = json.loads(raw) if "\\" in raw else raw[1:-1]
        converted = original.translate(case_table)
        return raw if converted == original else json.dumps(converted)

    values = {name: convert_case(column(name), upper) for name in column_names}
    for name, paths in paths_by_column.items():
        values[name] = edit_paths(
            column(name), [PathEdit(path, convert_json_string) for path in paths]
        )
    return table.with_values(values)
