"""Versioned Parquet tables with atomic commits and partition-level overwrites.

Each write goes to ``data/<write id>/period=<period>/``; see ``versions``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.keyed import DELETED, anti_join
from forecourt.operators.sieves import split_by_possible_match
from forecourt.sources.files import NewFolder
from forecourt.sources.versions import Version, Versioned

_PERIOD_COLUMN = "period"
_UNPARTITIONED_PERIOD = "all"
_COMPRESSION = "zstd"
# Each append adds a folder. A partition with this many folders is compacted into one.
_FOLDERS_BEFORE_COMPACTION = 64


class Table(Versioned):
    """A table at ``path``, optionally partitioned by the string expression ``period``.

    ``period`` comes from ``sources.periods``, so the partition count is bounded. Only writers need it.
    ``gather`` rebalances each partition into a few files, and ``order`` sets the sort order within them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        order: Sequence[str] = (),
        gather: bool = True,
    ):
        super().__init__(spark, path)
        self._period = period
        self._order = order
        self._gather = gather

    def periods(self) -> list[str]:
        return sorted(self.version().folders)

    def read(
        self, periods: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes don't affect the result."""
        snapshot = self.version(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        selected_periods = sorted(set(snapshot.folders if periods is None else periods))
        folders = [
            folder
            for period in selected_periods
            for folder in snapshot.folders.get(period, [])
        ]
        return self._scan(folders, StructType.fromJson(snapshot.schema))

    def written_between(self, start_version: int, end_version: int) -> DataFrame:
        """Read the rows of ``end_version`` that were added or rewritten after ``start_version``."""
        snapshot = self.version(end_version)
        folders = snapshot.all_folders() - self.version(start_version).all_folders()
        return self._scan(sorted(folders), StructType.fromJson(snapshot.schema))

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        if self._period is None:
            return [_UNPARTITIONED_PERIOD]
        return [period for (period,) in df.select(self._period).distinct().collect()]

    def replace(
        self,
        df: DataFrame,
        periods: Sequence[str] | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``periods``, with the corresponding rows of ``df``."""
        base = self.version()
        if periods is not None:
            df = df.filter(self._period.isin(list(periods)))
        self._commit(
            base,
            self._clustered(df),
            base.folders if periods is None else periods,
            note,
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the new rows read back from storage, to avoid recomputing them."""
        base = self.version()
        if fragmented := _fragmented_periods(base):
            self._commit(
                base, self._labelled(self.read(fragmented)), fragmented, base.note
            )
            base = self.version()
        return self._scan(
            self._commit(base, self._clustered(df), [], base.note), df.schema
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Upsert by deleting existing rows whose key is in ``replacing`` (default: ``df``) and inserting ``df``.

        Apart from compaction, only the partitions of ``replacing`` are read and rewritten; other rows are appended.
        ``replacing`` must include every key of ``df`` already in the table, and be cheap, as it is read three times.
        Existing rows that cannot match it are copied without a shuffle, so they stay clustered in a few files.
        """
        base = self.version()
        if not base.number:
            self._commit(base, self._clustered(df), [], note)
            return
        replacing = df if replacing is None else replacing
        periods = {*self.periods_of(replacing), *_fragmented_periods(base)}
        candidates, unmatched = split_by_possible_match(
            self.read(periods, base.number), replacing, keys
        )
        merged = anti_join(candidates, replacing, keys).unionByName(df)
        self._commit(
            base,
            self._labelled(unmatched).unionByName(self._clustered(merged)),
            periods,
            note,
        )

    def apply_changes(
        self, changes: DataFrame, keys: Sequence[str], note: dict | None = None
    ) -> None:
        """Insert, update and delete rows according to ``change_type``; see ``operators.keyed``."""
        upserts = changes.filter(changes["change_type"] != DELETED).drop("change_type")
        self.merge(upserts, keys, replacing=changes, note=note)

    def set_note(self, note: dict) -> None:
        """Publish a metadata-only version that replaces the note."""
        base = self.version()
        self._publish(Version(base.number + 1, base.schema, base.folders, note))

    def _labelled(self, df: DataFrame) -> DataFrame:
        return (
            df if self._period is None else df.withColumn(_PERIOD_COLUMN, self._period)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by period to avoid small files. Unlike a repartition, this splits oversized partitions."""
        with_period = self._labelled(df)
        return (
            with_period.hint("rebalance", _PERIOD_COLUMN)
            if self._period is not None and self._gather
            else with_period
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, output_folder: NewFolder) -> dict[str, str]:
        """Write uncommitted files and return each partition's folder. ``df`` must include any partition column."""
        if self._period is None:
            df.write.parquet(output_folder.path, "append", compression=_COMPRESSION)
            return {_UNPARTITIONED_PERIOD: output_folder.name}
        # Spark adds its own sort on the partition column when needed.
        sorted_df = (
            df.sortWithinPartitions(_PERIOD_COLUMN, *self._order) if self._order else df
        )
        sorted_df.write.parquet(
            output_folder.path, "append", _PERIOD_COLUMN, _COMPRESSION
        )
        return {
            name.removeprefix(f"{_PERIOD_COLUMN}="): f"{output_folder.name}/{name}"
            for name in output_folder.names(f"{_PERIOD_COLUMN}=*")
        }

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        dropped_periods: Iterable[str],
        note: dict | None,
    ) -> list[str]:
        """Commit ``df``, with any partition column, in place of ``dropped_periods``. Return the new folders."""
        output_folder = self._new_write()
        new_folders, dropped_periods = self._write(df, output_folder), set(
            dropped_periods
        )
        folders = {
            period: list(names)
            for period, names in base.folders.items()
            if period not in dropped_periods
        }
        for period, folder in new_folders.items():
            folders.setdefault(period, []).append(folder)
        schema = (df if self._period is None else df.drop(_PERIOD_COLUMN)).schema
        note = note or {}
        if not new_folders:
            output_folder.remove()
        if not base.number or folders != base.folders or note != base.note:
            self._publish(
                Version(base.number + 1, schema.jsonValue(), folders, note),
                output_folder,
                new_folders.values(),
            )
        return list(new_folders.values())


def _fragmented_periods(state: Version) -> list[str]:
    return [
        period
        for period, folders in state.folders.items()
        if len(folders) >= _FOLDERS_BEFORE_COMPACTION
    ]
