"""Distribute the package to executors for jobs that run its array code in tasks."""

from __future__ import annotations

import io
import zipfile
from functools import lru_cache
from importlib.resources import files
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

from sightline.sources.folders import Folder
from sightline.sources.workspace import get_checkpoint_folder


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Zip and distribute the package so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        queue = [(files("sightline"), "sightline")]
        for entry, name in queue:
            if entry.is_dir():
                queue.extend(
                    (child, f"{name}/{child.name}") for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    staging_folder = Folder(spark, get_checkpoint_folder(spark)).new_subfolder(
        "sightline-code"
    )
    staging_folder.remove_at_exit()
    folder, name = Folder(spark, staging_folder.path), f"sightline-{uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    context.addPyFile(folder.uri_of(name))
