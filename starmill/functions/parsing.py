"""Strict parsing of CSV lines and typed values.

``from_csv`` silently repairs malformed quoting and needs the field count up front, and casts are too permissive to
enforce a schema. These expressions return null for invalid input, so that the caller can quarantine it or fail.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

from starmill.functions import ColumnOrName, as_column

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Supported datetime pattern fields and their positions in the ISO formats.
_TIME_FIELD = re.compile("(yyyy|MM|dd|HH|mm|ss)")
_ISO_DATE = "yyyy-MM-dd"
_ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class LocalFormats:
    """Locale-specific formats that a source uses in addition to ISO. Only declared formats are accepted.

    Attributes:
        moments: Date and timestamp patterns built from ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and
            literal characters. Fields are fixed-width, and omitted time fields default to zero.
        decimal_marks: Characters accepted as the decimal separator.
        currency_signs: Currency symbols, at most one of which may prefix a decimal.
    """

    moments: tuple[str, ...] = ()
    decimal_marks: str = ""
    currency_signs: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for pattern in self.moments:
            if not set(_TIME_FIELD.findall(_ISO_DATE)) <= set(
                _TIME_FIELD.findall(pattern)
            ):
                raise ValueError(f"{pattern!r} lacks yyyy, MM or dd")

    def respell(self, text: ColumnOrName, data_type: DataType) -> Column:
        """Normalize text in a declared format to ISO, leaving other text unchanged. The result still needs parsing."""
        text = as_column(text)
        match data_type:
            case DateType() | TimestampNTZType():
                for pattern in self.moments:
                    text = _reformat_to_iso(
                        text, pattern, isinstance(data_type, DateType)
                    )
            case DecimalType():
                if self.currency_signs:
                    text = regexp_replace(
                        text,
                        rf"\A(?:{'|'.join(map(re.escape, self.currency_signs))})",
                        "",
                    )
                if self.decimal_marks:
                    text = translate(
                        text, self.decimal_marks, "." * len(self.decimal_marks)
                    )
        return text


ISO_ONLY = LocalFormats()


def split_fields(line: ColumnOrName) -> Column:
    """Split an RFC 4180 line into untrimmed fields. Return null if it is null, empty or has malformed quoting."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(is_complete_record(line), transform(raw_fields, _unquote))
    )


def is_complete_record(line: ColumnOrName) -> Column:
    """Check that a line has valid quoting and no field continues onto the next line."""
    line = as_column(line)
    return ~line.contains('"') | line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_header(line: ColumnOrName) -> Column:
    """Split a header line into column names, stripping any leading byte-order mark."""
    return split_fields(regexp_replace(line, r"\A\x{FEFF}", ""))


def parse_lossless(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Return null if it is malformed, ambiguous or would lose precision or a time zone."""
    match data_type:
        case DateType():
            regex = rf"\s*{_DATE}(?:[T ]00:00:00)?\s*"
        case TimestampNTZType():
            regex = rf"\s*{_DATE}(?:[T ][0-9:]{{5,8}}(?:\.[0-9]{{1,6}}0*)?)?\s*"
        case DecimalType(scale=scale):
            regex = rf"\s*[+-]?[0-9]*(?:\.[0-9]{{0,{scale}}}0*)?\s*"
        case _:
            regex = None
    return _cast_if_matches(as_column(text), data_type, regex)


def parse_canonical(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Return null unless it is in canonical form, without padding or a plus sign."""
    match data_type:
        case DateType():
            regex = _DATE
        case TimestampNTZType():
            regex = rf"{_DATE}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        case DecimalType(scale=scale) if scale > 0:
            regex = rf"-?[0-9]+(?:\.[0-9]{{1,{scale}}})?"
        case IntegralType() | DecimalType():
            regex = r"-?[0-9]+"
        case _:
            regex = None
    return _cast_if_matches(as_column(text), data_type, regex)


def _reformat_to_iso(text: Column, pattern: str, as_date: bool) -> Column:
    """Reorder datetime fields into ISO format by regex, so the session time zone and parser policy have no effect."""
    parts = _TIME_FIELD.split(pattern)
    fields = _TIME_FIELD.findall(pattern)
    regex = "".join(
        f"([0-9]{{{len(part)}}})" if part in fields else re.escape(part)
        for part in parts
    )
    target = _ISO_DATE if as_date and "HH" not in fields else _ISO_TIMESTAMP
    template = _TIME_FIELD.sub(
        lambda field: f"${fields.index(field[0]) + 1}" if field[0] in fields else "00",
        target,
    )
    return regexp_replace(text, rf"\A{regex}\z", template)


def _cast_if_matches(text: Column, data_type: DataType, regex: str | None) -> Column:
    value = text.try_cast(data_type)
    return value if regex is None else when(text.rlike(rf"\A{regex}\z"), value)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
