"""Writing table sets so that readers never see a partial run.

A set of tables is written into a folder no earlier run used; only when all
of them are written is one commit record appended to the set's log. The
record lists, for each table, the data folders that make it up, so a later
run can add rows to a table by writing only the new rows and committing the
longer list. Readers take the newest record, so a run stopped half-way is
never committed and a rerun replaces it. Nothing is deleted.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
# Tables of one set are written by this many concurrent Spark jobs; small
# tables then share the cluster instead of queueing behind each other.
WRITE_THREADS = 8
COMMIT_SCHEMA = "version string, committed_at double, tables map<string, array<string>>"

# CSV layout of exports: no header, "" for a quote, text kept as it is, null
# as an empty unquoted field and the empty string as "".
CSV_WRITE = {"header": "false", "quote": '"', "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On reading, the null token is a character that cannot occur in the text, so
# only an unquoted empty field reads as null and "" stays the empty string.
CSV_READ = {**CSV_WRITE, "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}


def _commit_log(root: str) -> str:
    return os.path.join(root, COMMITS)


def latest_commit(spark: SparkSession, root: str):
    """The newest commit record under ``root`` as a Row, or None."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(_commit_log(root))
        return commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    except Exception as err:  # no log before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def publish(tables: dict[str, DataFrame], root: str, fmt: str = "parquet",
            extend: bool = False) -> dict[str, list[str]]:
    """Write every table under a fresh version of ``root`` and commit it.

    With ``extend`` each table's new folder is added to the folders of the
    newest commit (an append); otherwise it replaces them. Tables are
    written concurrently and the commit record is appended only after all
    of them succeeded. Returns the committed folder lists.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    base = latest_commit(spark, root) if extend else None
    folders = dict(base["tables"]) if base is not None else {}
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    paths = {name: os.path.join(root, version, name) for name in tables}

    def write(name: str) -> None:
        writer = tables[name].write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE)
        elif fmt == "parquet":
            writer = writer.option("compression", "zstd")
        writer.save(paths[name])

    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, len(tables))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    for name, path in paths.items():
        folders[name] = list(folders.get(name, [])) + [path] if extend else [path]
    record = spark.createDataFrame([(version, time.time(), folders)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").json(_commit_log(root))
    return folders


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """Read one table of the newest committed version."""
    commit = latest_commit(spark, root)
    if commit is None or name not in commit["tables"]:
        raise FileNotFoundError(f"no committed table {name} under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.load(commit["tables"][name])
