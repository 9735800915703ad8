"""Array expressions for history sequences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recency_order(prefix: str = "") -> list[Column]:
    """Newest first: time desc, then action type desc, then item desc.

    Rows that still tie are identical in every output column, so any order
    among them gives the same sequences.
    """
    return [
        F.col(f"{prefix}timestamp").desc(),
        F.col(f"{prefix}action_type").desc(),
        F.col(f"{prefix}item_id").desc(),
    ]


def to_history_pairs(entries: Column, with_time: bool = False) -> Column:
    """Keep only ``(item_id, action_type)`` (and optionally ``timestamp``) of each entry."""

    def pick(x: Column) -> Column:
        fields = [x["item_id"].alias("item_id"), x["action_type"].alias("action_type")]
        if with_time:
            fields.append(x["timestamp"].alias("timestamp"))
        return F.struct(*fields)

    return F.transform(entries, pick)


def sequence_length(history: Column) -> Column:
    """Number of entries in a history, 0 when it is null."""
    return F.coalesce(F.size(history), F.lit(0))


def pad_with_zeros(values: Column, length: Column, max_len: int, zero: Column) -> Column:
    """Right-pad ``values`` (possibly null) with ``zero`` up to ``max_len`` elements.

    ``length`` is the number of real elements; padding is built once per row with
    ``array_repeat`` so no intermediate array longer than ``max_len`` is made.
    """
    real = F.coalesce(values, F.array_repeat(zero, 0))
    return F.concat(real, F.array_repeat(zero, F.lit(max_len) - length))


def padded_sequences(history: Column, max_len: int) -> tuple[Column, Column]:
    """Split an array of (item_id, action_type) into two aligned zero-padded arrays."""
    n, zeros = sequence_length(history), {"item_id": F.lit(0).cast("bigint"), "action_type": F.lit(0).cast("int")}

    def padded(field: str) -> Column:
        # Entries never lack a field. Saying so lets arrays be stored without a mark per element.
        real = F.transform(history, lambda entry: F.coalesce(entry[field], zeros[field]))
        return pad_with_zeros(real, n, max_len, zeros[field])

    return padded("item_id"), padded("action_type")


def real_length(types: Column) -> Column:
    """Count of real entries in a padded type array: only type 0 marks padding.

    Real entries have types 1 to 3 and padding is a suffix, so the count is the
    position of the first 0 minus one, found by a native search instead of a
    lambda over all K elements. ``training_set_validation`` checks the suffix.
    """
    first_pad = F.array_position(types, 0)
    return F.when(first_pad == 0, F.size(types)).otherwise(first_pad - 1).cast("int")


def nonzero_count(types: Column) -> Column:
    """Count of non-zero entries anywhere in a type array (no layout assumed)."""
    return F.size(F.filter(types, lambda t: t != 0)).cast("int")
