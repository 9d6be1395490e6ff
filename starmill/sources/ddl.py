"""DDL helpers for registering external tables in the catalog."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from starmill.functions import quoted


def build_external_table_ddl(
    path: str, schema: StructType, file_format: str, options: Mapping[str, object]
) -> str:
    """Build the DDL that follows ``CREATE TABLE <name>`` for an external table. Dropping the table keeps its files."""
    columns_sql = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    options_sql = ", ".join(
        f"{sql_string_literal(key)} {sql_string_literal(str(value))}"
        for key, value in {**options, "path": path}.items()
    )
    return f"({columns_sql}) USING {file_format} OPTIONS ({options_sql})"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
