"""Reference DuckDB SQL definitions of each job's output under its default settings.

The ``.sql`` files live next to their jobs. They specify semantics and are not optimised for scale;
the tests compare the Spark results against them. In a template, ``$name`` expands to the parameter
of that name or, if there is none, to the SQL file of that name as a subquery. A line
``-- set name = text`` sets a parameter unless an including file has already set it.
"""

from __future__ import annotations

import re
from pathlib import Path

from duewatch.operators.features import FEATURES

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}

PARAMETERS = {
    "as_of": "DATE '2026-03-01'",
    "features": ", ".join(FEATURES),
    "segment": (
        "CASE WHEN isnan(par30_probability) OR par30_probability < 0 THEN NULL"
        " WHEN par30_probability < 0.3 THEN 'Low' WHEN par30_probability < 0.6 THEN 'Medium'"
        " WHEN par30_probability <= 1 THEN 'High' END"
    ),
    "action": (
        "CASE risk_segment WHEN 'Low' THEN 'Soft SMS Reminder' WHEN 'Medium' THEN 'SMS Reminder'"
        " WHEN 'High' THEN 'Follow Up Gentle Call' END"
    ),
}

SETTING_PATTERN = re.compile(r"^-- set (\w+) = (.*)\n", re.MULTILINE)
PLACEHOLDER_PATTERN = re.compile(r"\$(\w+)")


def render_sql_definition(name: str, /, **settings: str) -> str:
    """Render a self-contained query. The input tables must be registered under their names."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    settings = {**dict(SETTING_PATTERN.findall(template)), **settings}
    params = {**PARAMETERS, **settings}

    def expand_placeholder(match: re.Match[str]) -> str:
        key = match[1]
        if key in params:
            return PLACEHOLDER_PATTERN.sub(expand_placeholder, params[key])
        return f"(\n{render_sql_definition(key, **settings)})"

    return PLACEHOLDER_PATTERN.sub(
        expand_placeholder, SETTING_PATTERN.sub("", template)
    )
