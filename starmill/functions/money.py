"""Sales amount calculations: exact decimals by default, with cent rounding for floating-point source prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, shiftright, try_divide
from pyspark.sql.types import DecimalType

from starmill.functions import ColumnOrName, as_column

AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(38, 2)

_LOW_BITS = 20


def gross_amount(
    quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Return quantity times unit price, or null if an input is null or the result overflows ``AMOUNT``."""
    return (as_column(quantity) * as_column(unit_price)).try_cast(AMOUNT)


def net_amount(
    quantity: ColumnOrName = "quantity",
    unit_price: ColumnOrName = "unit_price",
    discount: ColumnOrName = "discount",
) -> Column:
    """Return the gross amount minus the line's discount amount. May be negative; null on null input or overflow."""
    return (gross_amount(quantity, unit_price) - as_column(discount)).try_cast(AMOUNT)


def total(amount: ColumnOrName) -> Column:
    """Aggregate values that fit ``AMOUNT`` into an exact ``TOTAL`` sum, or null if there are no values.

    A decimal sum at this precision allocates a big integer per row. Instead, the high and low bits of the integer
    cents are summed separately, so that even trillions of maximum-size amounts do not overflow 64 bits.
    """
    cents = (as_column(amount) * 100).cast("long")
    high_sum = F.sum(shiftright(cents, _LOW_BITS))
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return ((high_sum.cast("decimal(19,0)") * 2**_LOW_BITS + low_sum) / 100).cast(TOTAL)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL``, replacing null with zero."""
    return coalesce(as_column(amount).cast(TOTAL), lit(0).cast(TOTAL))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division keeps only six decimal places. Return null on division by zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_cents(value: ColumnOrName) -> Column:
    """Round a double to cents as NumPy does: multiply by 100, round half to even, then divide by 100.

    Spark's ``round`` and ``bround`` use the double's decimal string and differ from NumPy on values such as 1.015.
    Adding zero normalizes -0.0 to 0.0.
    """
    return rint(as_column(value) * 100.0) / 100.0 + 0.0


def float_amounts(
    quantity: ColumnOrName, unit_price: ColumnOrName, discount: ColumnOrName
) -> dict[str, Column]:
    """Return ``gross_amount`` and ``net_amount`` from floating-point prices, rounded to cents, for ``withColumns``."""
    gross = round_cents(as_column(quantity) * as_column(unit_price))
    return {
        "gross_amount": gross,
        "net_amount": round_cents(gross - as_column(discount)),
    }
