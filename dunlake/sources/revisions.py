"""Merge-on-read tables, in which a load upserts a few keys without rewriting other rows.

A load appends its rows to a change log, and readers merge each key's latest revision with the base table. Once the
log is as large as the base table it is compacted into it, so rewrite cost stays proportional to the changed data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dunlake.operators.skew import LookupTable
from dunlake.sources.store import TableStore

_REVISION = "_revision"
_IS_ROW = "_is_row"


class VersionedTable:
    """A merge-on-read table in a store. Assumes non-null keys and a modest number of rows per key."""

    def __init__(self, store: TableStore, name: str, keys: Sequence[str]) -> None:
        self._store = store
        self._name = name
        self._changes = f"{name}_changes"
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._store.has(self._name)

    def read(self, only: LookupTable | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the full or partial keys in ``only``."""

        def scan(name: str) -> DataFrame:
            return (
                self._store.read(name)
                if only is None
                else only.join(self._store.read(name), "left_semi")
            )

        if self._store.is_empty(self._changes):
            return scan(self._name)
        base = scan(self._name)
        changes = scan(self._changes)
        latest = changes.groupBy(*self._keys).agg(F.max(_REVISION).alias(_REVISION))
        upserted = changes.filter(col(_IS_ROW)).join(
            latest, [*self._keys, _REVISION], "left_semi"
        )
        unchanged = base.join(latest, self._keys, "left_anti")
        return unchanged.select(*base.columns).union(upserted.select(*base.columns))

    def revise(self, df: DataFrame, clearing: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows for its keys, and delete any other keys in ``clearing``.

        Call at most once per commit.
        """
        store = self._store
        if not self.exists():
            store.replace(self._name, df)
            return
        changes = df.withColumn(_IS_ROW, lit(True))
        if clearing is not None:
            changes = changes.unionByName(
                clearing.select(*self._keys), allowMissingColumns=True
            )
        store.append(self._changes, changes.withColumn(_REVISION, lit(store.version)))
        if store.n_bytes(self._changes) >= store.n_bytes(self._name):
            store.replace(self._name, self.read())
            store.clear(self._changes)
