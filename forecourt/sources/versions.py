"""Immutable data folders, plus a small manifest, committed last, that lists the current ones::

    <path>/data/<write id>/...
    <path>/versions/0000000007.json

Overwriting a folder deletes it before the new rows exist, and renaming one is a copy on an object store.
With this layout, a failed write leaves only orphan files that readers ignore. The store assumes a single
writer; a write fails if a concurrent one commits first.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from forecourt.sources.files import Folder, NewFolder


@dataclass(frozen=True)
class Version:
    """A manifest listing the ``folders`` of each period. ``note`` is writer metadata, committed with the data."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    def all_folders(self) -> set[str]:
        return {folder for folders in self.folders.values() for folder in folders}


class Versioned:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._own_folders: dict[str, NewFolder] = {}

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. A store with no commits is at version 0."""
        name = (
            self._versions.last_name("*.json")
            if number is None
            else f"{number:010d}.json"
        )
        return (
            Version(**json.loads(self._versions.read_text(name)))
            if name and number != 0
            else Version()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def free_replaced(self) -> None:
        """Delete folders written by this instance that the latest version no longer references."""
        for folder in self._own_folders.keys() - self.version().all_folders():
            self._own_folders.pop(folder).remove(folder.partition("/")[2])

    def obsolete_paths(self, keep_versions: int) -> list[str]:
        """List expired manifests and the folders that no retained version references. Do not call during a write."""
        if keep_versions < 1:
            raise ValueError("The newest version must be kept")
        manifest_names = self._versions.names("*.json")
        retained = [
            self.version(int(name.removesuffix(".json")))
            for name in manifest_names[-keep_versions:]
        ]
        live_folders = {
            folder for version in retained for folder in version.all_folders()
        }
        live_write_ids = {folder.split("/")[0] for folder in live_folders}
        data_dir, candidates = Folder(self.spark, f"{self.path}/data"), []
        for write_id in data_dir.names() if retained else []:
            partitions = [
                f"{write_id}/{partition}"
                for partition in data_dir.names(f"{write_id}/*=*")
            ]
            candidates += partitions if write_id in live_write_ids else [write_id]
        return [
            *(
                f"{self._versions.path}/{name}"
                for name in manifest_names[:-keep_versions]
            ),
            *(
                f"{data_dir.path}/{folder}"
                for folder in candidates
                if folder not in live_folders
            ),
        ]

    def _new_write(self) -> NewFolder:
        return NewFolder(self.spark, f"{self.path}/data")

    def _publish(
        self,
        version: Version,
        write_dir: NewFolder | None = None,
        new_folders: Iterable[str] = (),
    ) -> None:
        """Commit ``version`` as the latest. ``new_folders`` are the folders written for it under ``write_dir``."""
        self._versions.publish_text(
            f"{version.number:010d}.json", json.dumps(asdict(version))
        )
        self._own_folders |= dict.fromkeys(new_folders, write_dir)
