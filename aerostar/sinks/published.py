"""The list of what is current in a folder of tables, changed in one step.

Data is always written to new folders, which nobody reads yet. A small
numbered file then names the folders that make up each table, so readers see
all tables change together or not at all: a job that stops at any point leaves
the earlier list in force. A file that was cut off while being written is not
valid JSON and is passed over.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from aerostar.sinks.lake import filesystem

_FOLDER = "_published"


def read_published(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The number of the last complete list below ``root`` and the list itself; (0, {}) before the first."""
    fs, folder = filesystem(spark, f"{root}/{_FOLDER}")
    if not fs.exists(folder):
        return 0, {}
    paths = sorted((f.getPath() for f in fs.listStatus(folder)), key=lambda p: p.getName(), reverse=True)
    for path in paths:
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return int(path.getName().partition(".")[0]), json.loads(text)
        except ValueError:
            continue
    return 0, {}


def publish(spark: SparkSession, root: str, after: int, tables: dict) -> None:
    """Make ``tables`` the current list, following list number ``after``.

    Fails, and changes nothing, if another job has published since then.
    """
    if read_published(spark, root)[0] != after:
        raise RuntimeError(f"another job has changed the tables in {root} meanwhile; run the load again")
    number = after + 1
    while True:
        fs, path = filesystem(spark, f"{root}/{_FOLDER}/{number:012d}.json")
        if not fs.exists(path):
            break
        number += 1  # left by a job that stopped while writing it
    stream = fs.create(path, False)
    stream.write(bytearray(json.dumps(tables).encode()))
    stream.close()
