"""Expressions on item strings and item arrays used by rule mining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item(name: str, value: Column) -> Column:
    """Format ``'<name>=<value>'``; null when the value is null."""
    return F.concat(F.lit(f"{name}="), value.cast("string"))


def bool_text(b: Column) -> Column:
    """Boolean as ``True``/``False`` text (capitalised, as the item vocabulary uses)."""
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def item_value(items: Column, name: str) -> Column:
    """Value after ``'<name>='`` of the first item in the array carrying that name."""
    prefix = f"{name}="
    hit = F.filter(items, lambda x: x.startswith(prefix))
    return F.when(F.size(hit) > 0, F.substring(F.element_at(hit, 1), len(prefix) + 1, 1 << 30))


def nonempty_subsets(items: Column) -> Column:
    """All non-empty subsets of a (short, sorted) item array, each kept sorted.

    Subsets are generated by bit masks 1..2^n-1, so the array must stay short:
    transactions here hold one item per attribute.
    """
    n_masks = F.pow(F.lit(2), F.size(items)).cast("int") - 1
    return F.transform(
        F.sequence(F.lit(1), n_masks),
        lambda m: F.filter(items, lambda x, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), F.lit(2)) == 1),
    )


def joined(arr: Column, sep: str = "|") -> Column:
    return F.array_join(arr, sep)
