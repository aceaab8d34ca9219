"""Reference SQL definitions of the reports, in DuckDB's dialect, used to validate results.

Each ``<name>.sql`` is stored next to the equivalent implementation, and is written for clarity
on small data rather than for speed. A ``-- uses: a, b`` header on the first line declares the other
definitions it reads as tables. Two macros are expanded on load: ``km(lat, lon, lat, lon)`` computes
the great-circle distance, and ``number(text)`` parses a finite decimal number.
"""

import functools
import re
from pathlib import Path

_USES_PREFIX = "-- uses:"
_MACRO_PATTERN = re.compile(r"\b(km|number)\(([\w., ]+)\)")


def _distance_km_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    haversine = (
        f"(pow(sin(radians({lat_a} - {lat_b}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_a} - {lon_b}) / 2), 2))"
    )
    return f"(2 * 6371 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - {haversine}))))"


def _parse_number_sql(text: str) -> str:
    number_pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    value = f"try_cast(regexp_extract({text}, '{number_pattern}', 1) AS DOUBLE)"
    return f"if(isfinite({value}), {value}, NULL)"


def _expand_macro(call: re.Match) -> str:
    return {"km": _distance_km_sql, "number": _parse_number_sql}[call[1]](
        *call[2].split(", ")
    )


@functools.cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {
        path.stem: _MACRO_PATTERN.sub(_expand_macro, path.read_text("utf-8"))
        for path in files
    }


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_definitions())


def steps(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its dependencies, keyed by name in topological order."""
    text = _load_definitions()[name]
    deps = (
        text.partition("\n")[0].removeprefix(_USES_PREFIX).split(",")
        if text.startswith(_USES_PREFIX)
        else []
    )
    upstream_steps = {
        step: sql for dep in deps for step, sql in steps(dep.strip()).items()
    }
    return {**upstream_steps, name: text}


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies as CTEs."""
    ctes = (f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps(name).items())
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
