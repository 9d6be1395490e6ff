"""Column expressions that run in the JVM and are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a SQL identifier so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"
