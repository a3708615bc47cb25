"""Binning expressions. Bins are right-closed: a value on an edge belongs to the lower bin."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, floor, greatest, lit, when

from tallyforge.functions.sql import double_literal, quoted


def bin_index(
    column: str, edges: Sequence[float], *, inclusive: bool = False
) -> Column:
    """Count the ascending `edges` less than the value (or equal to it, if `inclusive`).

    The expression uses binary search, so 100 edges cost seven comparisons per row.
    """
    value = quoted(column)
    operator = ">=" if inclusive else ">"

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        upper_sql = build_search_sql(mid + 1, high)
        lower_sql = build_search_sql(low, mid)
        return f"if({value} {operator} {double_literal(edges[mid])}, {upper_sql}, {lower_sql})"

    return expr(f"if({value} IS NULL, NULL, {build_search_sql(0, len(edges))})")


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the value's bin. The first bin includes its lower edge."""
    label = when(value < edges[0], None)
    for edge, name in zip(edges[1:], labels, strict=True):
        label = label.when(value <= edge, name)
    return label


def bin_upper_edge(value: Column, width: int) -> Column:
    """Return the value's upper bin edge, given edges 0, width, ...; zero is in the first bin."""
    return when(value >= 0, greatest(ceil(value / width), lit(1)) * width)


def bin_centre(value: Column, width: Column) -> Column:
    """Return the centre of the value's bin, with bins centred on multiples of `width`."""
    return ceil(value / width - 0.5) * width


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to a multiple of `step`."""
    return floor(value / step) * step
