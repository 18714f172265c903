"""Publish outputs by staging and renaming: no output is modified until all replacements have been written.

::

    <folder>/<name>                     current version, visible to readers
    <folder>/_publishing-<id>/<name>    new version, while it is being written
    <folder>/_replaced/<id>/<name>      backup of the previous version

Spark and Hive ignore directories that start with an underscore. A run deletes only what it wrote itself, so output
from earlier runs stays in ``_replaced`` for the storage owner to restore or expire.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from fairweather.sources.paths import (
    Folder,
    to_qualified_uri,
    list_dir_nested,
    ensure_dir,
    list_dir,
    touch,
)

COMPLETE, REPLACED = "_COMPLETE", "_replaced"
_STAGING_PREFIX = "_publishing-"
_MARKER_FILES = {COMPLETE, "_SUCCESS"}
# Above this many outputs, it is cheaper to refresh Spark's caches for the whole parent directory.
_SMALL_OUTPUT_COUNT = 8

# Hash of the file names in each output published by this run. Spark never reuses a file name.
_published: dict[str, int] = {}


def _list_staged_outputs(spark: SparkSession, staging_path: str) -> set[str]:
    return set(list_dir(spark, staging_path)) - _MARKER_FILES


def _list_interrupted_stages(spark: SparkSession, folder: str) -> list[str]:
    staging_dirs = (
        name for name in list_dir(spark, folder) if name.startswith(_STAGING_PREFIX)
    )
    return [
        staging_dir
        for staging_dir in staging_dirs
        if COMPLETE in list_dir(spark, f"{folder}/{staging_dir}")
    ]


def _backup_dir(staging_dir: str) -> str:
    return f"{REPLACED}/{staging_dir.removeprefix(_STAGING_PREFIX)}"


def _pending_renames(
    spark: SparkSession, folder: str, staging_dir: str
) -> Iterator[tuple[str, str]]:
    """Yield the renames that commit the staged outputs. After a partial commit, yield only the remaining ones."""
    names = _list_staged_outputs(spark, f"{folder}/{staging_dir}")
    if existing_names := names.intersection(list_dir(spark, folder)):
        ensure_dir(spark, f"{folder}/{_backup_dir(staging_dir)}")
    for name in sorted(names):
        if name in existing_names:
            yield name, f"{_backup_dir(staging_dir)}/{name}"
        yield f"{staging_dir}/{name}", name


def find_pending_outputs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the staged path of each output that was fully written but not yet committed when its run was killed."""
    staging_paths = (
        f"{folder}/{staging_dir}"
        for staging_dir in _list_interrupted_stages(spark, folder)
    )
    return {
        name: f"{staging_path}/{name}"
        for staging_path in staging_paths
        for name in _list_staged_outputs(spark, staging_path)
    }


def commit_pending_outputs(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> None:
    """Commit all pending outputs, or only those staged together with any of ``names``."""
    for staging_dir in _list_interrupted_stages(spark, folder):
        if names is None or _list_staged_outputs(
            spark, f"{folder}/{staging_dir}"
        ).intersection(names):
            for rename in _pending_renames(spark, folder, staging_dir):
                Folder(spark, folder).rename(*rename)


def _clean_up_replaced_outputs(
    spark: SparkSession, folder: str, backup_dir: str
) -> None:
    """Invalidate Spark's caches for the replaced outputs, and delete the backups of those written by this run."""
    replaced = list_dir_nested(spark, f"{folder}/{backup_dir}")
    for path in (
        [f"{folder}/{name}" for name in replaced]
        if len(replaced) <= _SMALL_OUTPUT_COUNT
        else [folder]
    ):
        spark.catalog.refreshByPath(path)
    owned_names = [
        name
        for name, files in replaced.items()
        if _published.pop(f"{folder}/{name}", None) == hash(files)
    ]
    output_dir = Folder(spark, folder)
    for name in (
        [backup_dir]
        if owned_names and len(owned_names) == len(replaced)
        else [f"{backup_dir}/{name}" for name in owned_names]
    ):
        output_dir.remove(name)


@contextmanager
def publication(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory, then commit its contents together, replacing same-named outputs in ``folder``.

    If the block or a rename fails, all existing outputs are left intact. A process killed during the renames cannot
    roll them back, so the next publication of any of its outputs completes the commit. Each output supports one writer
    at a time. A publication into the staging directory of another is committed as part of the outer one.
    """
    folder = to_qualified_uri(spark, folder)
    if folder.rpartition("/")[2].startswith(_STAGING_PREFIX):
        yield folder
        return
    output_dir = Folder(spark, folder)
    completed_renames = []
    staging_dir = f"{_STAGING_PREFIX}{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    ensure_dir(spark, f"{folder}/{staging_dir}")
    try:
        yield f"{folder}/{staging_dir}"
        staged_outputs = list_dir_nested(spark, f"{folder}/{staging_dir}")
        commit_pending_outputs(spark, folder, staged_outputs)
        touch(spark, f"{folder}/{staging_dir}/{COMPLETE}")
        for rename in _pending_renames(spark, folder, staging_dir):
            output_dir.rename(*rename)
            completed_renames.append(rename)
    except Exception:
        for source, target in reversed(completed_renames):
            output_dir.rename(target, source)
        # Delete the marker first, so that a crash cannot leave a partial staging directory that looks complete.
        output_dir.remove(f"{staging_dir}/{COMPLETE}")
        output_dir.remove(staging_dir)
        raise
    output_dir.remove(staging_dir)
    _clean_up_replaced_outputs(spark, folder, _backup_dir(staging_dir))
    _published.update(
        {
            f"{folder}/{name}": hash(files)
            for name, files in staged_outputs.items()
            if set(files) - _MARKER_FILES
        }
    )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for writing ``path``, or several paths with that prefix, as a single ``publication``."""
    folder, _, name = to_qualified_uri(spark, path).rpartition("/")
    with publication(spark, f"{folder}/") as staging_path:
        yield f"{staging_path}/{name}"
