"""DuckDB SQL specs that define the expected result of each query.

A query's spec is the `<query name>.sql` file next to its code. A `$name` placeholder expands to
the shared clauses in `<name>.sql`. The specs detect NaN from a number's string form, because DuckDB
evaluates `isnan` and range predicates using Parquet statistics, which exclude NaN.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_spec_sql(name: str) -> str:
    """Load the SQL spec `name`, recursively expanding placeholders for shared clauses."""
    template = Template(_find_spec_files()[name].read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            placeholder: load_spec_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )


def has_spec(name: str) -> bool:
    return name in _find_spec_files()
