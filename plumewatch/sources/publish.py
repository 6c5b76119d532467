"""Publishing results as named tables that readers never see half-written.

A publish writes a new version folder below ``<root>/<name>/``, evaluates the
table's key rule on the rows as they are written (one pass, through
``DataFrame.observe``), and only then marks the version as published and
points the catalog table at it.  A failed rule, a failed write or a stop midway
leaves the previous version serving readers.  Version folders are named by
publish time so that the latest published one is the current table.

A table can also be published in parts.  Then a version writes only the parts
that changed, and its marker lists the folders of all parts, most of them
written by earlier versions.  A part has several folders when versions add
changed rows to it (``publish_changes``).

Table properties carry the layer (``quality``), whether a reset is allowed,
and whether changes are tracked.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumewatch.session import file_system, path_exists
from plumewatch.sources.feeds import KeyRule

PUBLISHED_MARKER = "_PUBLISHED"
PART = "published_part"
VERSION = "published_version"


class KeyGateError(RuntimeError):
    """A required-key rule failed; nothing was published."""

    def __init__(self, rule: str, table: str, violations: int):
        super().__init__(f"rule {rule} failed for {table}: {violations} row(s) with a NULL required key")
        self.rule, self.table, self.violations = rule, table, violations


class ResetRefusedError(RuntimeError):
    """The table is protected from resets."""


@dataclass(frozen=True)
class Published:
    name: str
    path: str
    rows: int
    metrics: dict = field(default_factory=dict)


def _create(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = file_system(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def version_parts(spark: SparkSession, version: str) -> dict[str, list[str]]:
    """Folders of each part of a published version; one published as a whole is its own only part."""
    fs, p = file_system(spark, f"{version}/{PUBLISHED_MARKER}")
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    parts = json.loads(text) if text else {"": version}
    return {part: [folders] if isinstance(folders, str) else folders for part, folders in parts.items()}


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a version folder that this same publish call created."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def published_versions(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Paths of a table's published versions, the latest first."""
    fs, p = file_system(spark, f"{root}/{name}")
    found = [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
    return (v for v in sorted(found, reverse=True) if path_exists(spark, f"{v}/{PUBLISHED_MARKER}"))


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the latest published version of a table, or None."""
    return next(published_versions(spark, root, name), None)


def _register(spark: SparkSession, name: str, path: str, layer: str, comment: str,
              reset_allowed: bool, change_tracking: bool, database: str | None, metrics: dict | None = None) -> None:
    table = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    props = {
        "quality": layer,
        "reset.allowed": str(reset_allowed).lower(),
        "change.tracking": str(change_tracking).lower(),
        **{k: str(v) for k, v in (metrics or {}).items()},
    }
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    safe_comment = comment.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({prop_sql})")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION '{path}' "
            f"COMMENT '{safe_comment}' TBLPROPERTIES ({prop_sql})"
        )


def publish(
    df: DataFrame,
    name: str,
    root: str,
    layer: str,
    comment: str = "",
    rule: KeyRule | None = None,
    reset_allowed: bool = False,
    change_tracking: bool = False,
    database: str | None = None,
    partition_by: list[str] | None = None,
    tag: str | None = None,
    observe: dict | None = None,
    part: Column | None = None,
    one_part: bool = False,
) -> Published:
    """Write ``df`` as the next version of table ``name`` and switch to it.

    With a ``rule``, rows breaking it are counted while the version is
    written; any violation discards the new version and raises
    ``KeyGateError`` naming the rule, so the previous version stays current.
    ``tag`` is recorded in the version's folder name (see ``published_tags``).
    ``observe`` maps names to aggregate columns computed in the same pass; their
    values are returned and recorded as table properties ``metric.<name>``.
    With ``part``, text that names each row's part, ``df`` holds the new content
    of some parts and all other parts stay as they are, without being rewritten.
    Such a table lies in several folders; read it with ``read_published``.  With
    ``one_part``, all of ``df`` is one part, which is then written by many tasks.
    """
    spark = df.sparkSession
    version = f"{root}/{name}/v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
    obs = Observation(f"publish_{name}_{uuid.uuid4().hex[:6]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if rule is not None:
        metrics.append(F.count_if(~F.expr(rule.predicate) | F.expr(rule.predicate).isNull()).alias("violations"))
    for key, agg in (observe or {}).items():
        metrics.append(agg.alias(f"metric.{key}"))
    observed = df.observe(obs, *metrics)
    if part is not None:
        observed, partition_by = observed.withColumn(PART, part), [PART]
        if not one_part:
            observed = observed.repartition(PART)
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.parquet(version)
        stats = obs.get
    except Exception:
        _delete_own(spark, version)
        raise
    if rule is not None and stats.get("violations", 0):
        _delete_own(spark, version)
        raise KeyGateError(rule.name, name, int(stats["violations"]))
    extra = {k: v for k, v in stats.items() if k.startswith("metric.")}
    if part is not None:
        before = current_version(spark, root, name)
        parts = {**(version_parts(spark, before) if before else {}), **_written_parts(spark, version)}
        _create(spark, f"{version}/{PUBLISHED_MARKER}", json.dumps(parts))
        return Published(name, version, int(stats["rows"]), {k[len("metric."):]: v for k, v in extra.items()})
    _create(spark, f"{version}/{PUBLISHED_MARKER}")
    _register(spark, name, version, layer, comment, reset_allowed, change_tracking, database, extra)
    return Published(name, version, int(stats["rows"]), {k[len("metric."):]: v for k, v in extra.items()})


def publish_changes(df: DataFrame, name: str, root: str, tags: Sequence[str], number: str, part: Column) -> None:
    """Write the changes of several versions of table ``name`` at once, then publish these one by one.

    There is a version for each of ``tags``, and column ``number`` says to which of
    them, counted from 1, a row belongs.  Its rows are added to those that their part
    holds; column ``published_version`` grows from version to version, so a reader
    can tell which rows replace others.  After a stop, the versions published by then stay.
    """
    spark = df.sparkSession
    written = f"{root}/{name}/changes-{uuid.uuid4().hex}"
    start = time.time_ns()
    rows = df.withColumns({VERSION: F.lit(start) + F.col(number), PART: part}).repartition(number, PART)
    try:
        rows.write.partitionBy(number, PART).parquet(written)
    except Exception:
        _delete_own(spark, written)
        raise
    before = current_version(spark, root, name)
    parts = version_parts(spark, before) if before else {}
    for k, tag in enumerate(tags, 1):
        for changed, folders in _written_parts(spark, f"{written}/{number}={k}").items():
            parts[changed] = [*parts.get(changed, []), *folders]
        _create(spark, f"{root}/{name}/v{start + k:020d}-{tag}/{PUBLISHED_MARKER}", json.dumps(parts))


def _written_parts(spark: SparkSession, version: str) -> dict[str, list[str]]:
    fs, p = file_system(spark, version)
    folders = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    return {f.getName().split("=", 1)[1]: [f.toString()] for f in folders if f.getName().startswith(f"{PART}=")}


def published_tags(spark: SparkSession, root: str, name: str) -> list[str]:
    """The ``tag`` of each published version, the latest first."""
    return [path.rstrip("/").rsplit("/", 1)[1].split("-", 1)[1] for path in published_versions(spark, root, name)]


def read_published(spark: SparkSession, root: str, name: str, parts: Collection[str] | None = None) -> DataFrame:
    """The current version of a published table, or only the listed ``parts`` of it."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no published version below {root}")
    held = version_parts(spark, path)
    wanted = [folder for part, folders in held.items() if parts is None or part in parts for folder in folders]
    if wanted:
        return spark.read.parquet(*wanted)
    return spark.read.parquet(*next(iter(held.values()))).limit(0)


def table_properties(spark: SparkSession, table: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def reset(spark: SparkSession, table: str) -> None:
    """Empty a table for a full rebuild, unless it is protected from resets.

    The reset publishes nothing itself: it unregisters the table so that the
    next publish starts it afresh.  Version folders stay on storage.
    """
    props = table_properties(spark, table)
    if props.get("reset.allowed", "false") != "true":
        raise ResetRefusedError(f"table {table} is protected from reset")
    spark.sql(f"DROP TABLE {table}")
