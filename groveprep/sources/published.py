"""Tables that are replaced as a whole: readers see all of the old version or all of the new one.

Every version lies in folders of its own. Once all of its tables are written, a line in a log names it, and readers follow the
last line. A run that fails halfway leaves no line, so the version before stays in place, complete. Older versions
are never deleted here; whoever keeps the storage can drop folders that the log's last line doesn't name.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOG = "number long, version string, paths map<string, string>"


def publish(root: str, log: str, tables: Mapping[str, tuple[DataFrame, str]]) -> dict[str, str]:
    """Write ``tables`` as the next version of what the ``log`` folder under ``root`` describes, and return their paths.

    Each table comes with its path under ``root``, which holds ``{version}`` and ends in ``.parquet`` or ``.json``. A table may read
    the version before: that one stays as it is.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    base, number = root.rstrip("/"), (_last(spark, root, log) or {"number": 0})["number"] + 1
    version = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
    paths = {}
    for name, (table, path) in tables.items():
        paths[name] = path.format(version=version)
        kind = path.rsplit(".", 1)[1]
        table.write.mode("errorifexists").format(kind).save(f"{base}/{paths[name]}")
    spark.createDataFrame([(number, version, paths)], _LOG).coalesce(1).write.mode("append").json(f"{base}/{log}")
    return {name: f"{base}/{path}" for name, path in paths.items()}


def published(spark: SparkSession, root: str, log: str) -> dict[str, str]:
    """Where the tables of the last complete version lie; empty if there is none yet."""
    last = _last(spark, root, log)
    return {} if last is None else {name: f"{root.rstrip('/')}/{path}" for name, path in last["paths"].items()}


def _last(spark: SparkSession, root: str, log: str):
    try:
        return spark.read.schema(_LOG).json(f"{root.rstrip('/')}/{log}").orderBy("number", "version", ascending=False).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
