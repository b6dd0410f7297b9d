"""Folders that appear in one step.

A job writes its rows to a new folder under ``_new``, where no reader looks, and
then moves the finished folder to its place.  Readers see all of it or nothing, and
a job that fails half-way leaves nothing behind that anyone reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it wants it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def new_folder(base: str) -> str:
    return f"{base}/_new/{uuid.uuid4().hex}"


def publish(spark: SparkSession, made: str, place: str) -> bool:
    """Move the folder ``made`` to ``place``; False when that exists already."""
    store, target = _store(spark, place)
    if store.exists(target):
        return False
    store.mkdirs(target.getParent())
    if not store.rename(_store(spark, made)[1], target):
        raise OSError(f"cannot move {made} to {place}")
    return True


def published(spark: SparkSession, base: str) -> list[str]:
    """Names of the folders in ``base`` that have been published, sorted."""
    store, place = _store(spark, base)
    if not store.exists(place):
        return []
    names = [entry.getPath().getName() for entry in store.listStatus(place) if entry.isDirectory()]
    return sorted(name for name in names if name[0] not in "_.")
