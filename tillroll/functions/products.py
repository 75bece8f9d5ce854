"""Column expressions for product names, categories and receipt line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that point-of-sale systems emit for a missing category ("undetermined").
UNDETERMINED_CATEGORY = "Не определена"


def known_category(column: str, sentinel: str = UNDETERMINED_CATEGORY) -> Column:
    """Replace the sentinel category with null. The comparison is case- and whitespace-sensitive."""
    return F.when(F.col(column) != sentinel, F.col(column))


def first_non_null_source(**candidates: Column) -> Column:
    """Return the name of the first non-null candidate (the one ``coalesce`` would select), or ``none``."""
    source_names = [
        F.when(value.isNotNull(), name) for name, value in candidates.items()
    ]
    return F.coalesce(*source_names, F.lit("none"))


def first_word(column: str) -> Column:
    """Return the first sequence of letters in lower case, or null if there are no letters."""
    return F.lower(F.regexp_substr(column, F.lit(r"\p{L}+")))


def list_length(column: str) -> Column:
    """Return the array length as a bigint, treating a null array as empty.

    For an array of structs, pass one small field, such as ``line_items.price``, so that only that field is read.
    """
    return F.coalesce(F.array_size(column), F.lit(0)).cast("bigint")


def basket_amount(column: str = "line_items") -> Column:
    """Sum price times quantity over the items where both are non-null, or return 0 if there are none."""
    amounts = F.zip_with(
        f"{column}.price",
        f"{column}.quantity",
        lambda price, quantity: price * quantity,
    )
    total = F.aggregate(
        F.array_compact(amounts), F.lit(0.0), lambda acc, amount: acc + amount
    )
    return F.coalesce(total, F.lit(0.0))


def basket_digest(column: str = "line_items") -> Column:
    """Return a SHA-256 digest of the line items, so arrays can be compared for equality without shuffling them."""

    def canonicalize_item(item: Column) -> Column:
        # Adding zero normalises -0.0 to 0.0; they compare equal but serialise differently.
        return F.when(
            item.isNotNull(),
            F.struct(item["name"], item.price + 0.0, item.quantity + 0.0),
        )

    return F.sha2(F.to_json(F.transform(column, canonicalize_item)), 256)
