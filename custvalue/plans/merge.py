"""Upserts into a kept table: new rows replace old rows with the same key, others stay."""

from __future__ import annotations

from pyspark.sql import DataFrame

from custvalue.plans.versioned import VersionedTable


def merge_by_key(kept: VersionedTable, new_rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """Merge ``new_rows`` into ``kept`` and commit the result as its next version.

    The merged table is every new row plus every kept row whose key the new rows do not
    have; keys stay unique when they are unique in both inputs.  Both sides are shuffled by
    key once; the commit replaces the table atomically (see ``VersionedTable``).
    """
    old = kept.current()
    merged = new_rows if old is None else new_rows.unionByName(
        old.select(*new_rows.columns).join(new_rows.select(key), key, "left_anti")
    )
    kept.commit(merged, note="merge")
    return kept.current()
