"""The reports, audits and feed jobs, each a function of DataFrames.

Beside the modules lie ``<report>.sql`` files: DuckDB SQL that states what a
report returns over the store tables (views named ``shop_orders`` and so on).
The tests run them and compare with the Spark plans.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement describing report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
