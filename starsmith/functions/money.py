"""Validation and repair of the sales rule, amount = quantity x price.

Inputs are cast to bigint, so products of 32-bit values cannot overflow. Both repair functions
expect the raw source values; passing the output of one to the other gives different results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsmith.functions.columns import ColumnOrName, as_column, integer_divide


def _cast_to_bigint(*cols: ColumnOrName) -> list[Column]:
    return [as_column(col).cast("bigint") for col in cols]


def repair_amount(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return quantity * abs(price). If either is null, fall back to the amount when positive."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return F.coalesce(quantity * F.abs(price), F.when(amount > 0, amount))


def repair_unit_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the price if positive, otherwise amount / quantity truncated toward zero."""
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    return F.when(price > 0, price).when(
        quantity != 0, integer_divide(amount, quantity)
    )


def violates_amount_rule(
    amount: ColumnOrName,
    quantity: ColumnOrName,
    price: ColumnOrName,
    allow_negative: bool = False,
) -> Column:
    """Return true unless all three values are positive and amount = quantity * price. Never null.

    `allow_negative` also accepts negative values that satisfy the equation, such as returns.
    """
    amount, quantity, price = _cast_to_bigint(amount, quantity, price)
    has_valid_signs = amount != 0 if allow_negative else (quantity > 0) & (price > 0)
    return ~F.coalesce(has_valid_signs & (amount == quantity * price), F.lit(False))
