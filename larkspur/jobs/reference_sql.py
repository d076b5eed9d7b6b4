"""All reference SQL by query name (DuckDB dialect, tables as views by name)."""

from larkspur.jobs import catalogue_sql, sensors_sql, text_sql


def reference_sql() -> dict[str, str]:
    return {**catalogue_sql.REFERENCE_SQL, **sensors_sql.REFERENCE_SQL,
            **text_sql.REFERENCE_SQL}
