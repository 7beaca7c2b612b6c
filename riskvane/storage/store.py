"""Layered table storage under a single root location, registered in the Spark catalog."""

import json
import re
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskvane.functions.expressions import quote_literal
from riskvane.storage import files
from riskvane.storage.commits import RETENTION, SNAPSHOT, CommitLog
from riskvane.storage.descriptions import DESCRIPTIONS
from riskvane.storage.keyed import KeyedTable
from riskvane.storage.relations import RelationKind, Relation
from riskvane.storage.scratch import create_scratch_folder

_NOTE_PROPERTY = "riskvane.note"


def _build_ddl_clause(relation: Relation) -> str:
    """Build the DDL that follows the name in CREATE TABLE or CREATE VIEW, including any comments."""
    is_view = relation.kind is RelationKind.VIEW
    columns, using_clause = (
        (relation.columns, "")
        if is_view
        else (relation.schema.split(","), "USING parquet")
    )
    if relation not in DESCRIPTIONS:
        return f"({', '.join(columns)}) {using_clause}"
    table_comment, column_comments = DESCRIPTIONS[relation]
    column_defs = (
        f"{column} COMMENT {quote_literal(column_comments[name])}"
        for name, column in zip(relation.columns, columns)
    )
    return f"({', '.join(column_defs)}) {using_clause} COMMENT {quote_literal(table_comment)}"


def _require_table(relation: Relation) -> None:
    if relation.kind is not RelationKind.TABLE:
        raise ValueError(
            f"{relation.name} is of kind {relation.kind}, not a table that is replaced whole."
        )


class Store:
    """Manage tables and views in the raw, bronze, silver, gold and decisions layers.

    Each layer is a catalog database, so readers can query `gold.monthly_scorecard` by name. The files
    are the source of truth: a new session rediscovers its tables without a persistent metastore.

    Args:
        spark: Session whose catalog the tables and views are registered in.
        location: Shared root directory for the data files.
        prefix: Prepended to every layer name. Stores that share a catalog need different prefixes.
        compact_after: Number of upserts after which a keyed table is compacted.
        retention: How long a version written and then superseded by this instance remains readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        prefix: str = "",
        compact_after: int = 24,
        retention: timedelta = RETENTION,
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.prefix = prefix
        self.adopted: dict[str, str] = {}
        self._compact_after = compact_after
        self._retention = retention
        self._commits: dict[Relation, CommitLog] = {}
        self._layers: set[str] = set()
        self._registered: dict[Relation, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that is deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark),
            prefix=f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def name(self, relation: Relation) -> str:
        """Return the relation's qualified name in the catalog."""
        return f"{self.prefix}{relation.layer}.{relation.name}"

    def path(self, relation: Relation) -> str:
        """Return the relation's data directory."""
        return f"{self.location}/{relation.layer}/{relation.name}"

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.location}/checkpoints/{job_name}"

    def commits(self, relation: Relation) -> CommitLog:
        """Return the table's commit log."""
        return self._commits.setdefault(
            relation, CommitLog(self.spark, self.path(relation), self._retention)
        )

    def keyed(self, relation: Relation) -> KeyedTable:
        """Open a table that supports upserts by key."""
        return KeyedTable(self.commits(relation), relation, self._compact_after)

    def adopt(self, relation: Relation, path: str) -> None:
        """Register existing Parquet files as the table until its first overwrite. The files are never modified."""
        _require_table(relation)
        if not self._register_newest(relation):
            self.adopted[relation.name] = files.qualify_path(self.spark, path)
            self._register(relation, self.adopted[relation.name])

    def replace(
        self, relation: Relation, df: DataFrame, *, note: dict | None = None
    ) -> DataFrame:
        """Atomically overwrite a table and read it back from the catalog. `note` is stored as column metadata."""
        _require_table(relation)
        df = relation.conform(df)
        df = df.withMetadata(
            relation.columns[0], {_NOTE_PROPERTY: json.dumps(note)} if note else {}
        )
        self._register(relation, self.commits(relation).write(df, SNAPSHOT))
        return self.spark.table(self.name(relation))

    def append(self, relation: Relation, df: DataFrame) -> DataFrame:
        """Atomically append rows. This rewrites the whole table, so use a keyed table for frequent appends."""
        return self.replace(
            relation, self.read(relation).unionByName(relation.conform(df))
        )

    def note(self, relation: Relation) -> dict | None:
        """Return the `note` metadata stored with the table's current version, if any."""
        snapshot_path, _ = self.commits(relation).current()
        return (
            json.loads(
                self.spark.read.parquet(snapshot_path)
                .schema[0]
                .metadata.get(_NOTE_PROPERTY, "null")
            )
            if snapshot_path
            else None
        )

    def publish_view(
        self, relation: Relation, query: str, source: Relation
    ) -> DataFrame:
        """Create or replace a view and return it. `{source}` in `query` expands to the source's qualified name."""
        self._register_newest(source)
        self._create_layer(relation.layer)
        view_sql = query.format(source=self.name(source))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(relation)} {_build_ddl_clause(relation)} AS {view_sql}"
        )
        return self.spark.table(self.name(relation))

    def has(self, relation: Relation) -> bool:
        """Return whether the table or view exists."""
        if relation.kind is RelationKind.KEYED:
            return self.keyed(relation).exists()
        if relation.kind is RelationKind.APPENDED:
            return files.exists(self.spark, self.path(relation))
        return self._register_newest(relation) or self.spark.catalog.tableExists(
            self.name(relation)
        )

    def read(self, relation: Relation) -> DataFrame:
        """Return the current rows of a table or view. Later writes do not affect the returned DataFrame."""
        if relation.kind is RelationKind.KEYED:
            return self.keyed(relation).read()
        if relation.kind is RelationKind.APPENDED:
            return self.spark.read.schema(relation.schema).parquet(self.path(relation))
        self._register_newest(relation)
        return self.spark.table(self.name(relation))

    def _register_newest(self, relation: Relation) -> bool:
        snapshot_path = (
            self.commits(relation).current()[0]
            if relation.kind is RelationKind.TABLE
            else None
        )
        if snapshot_path:
            self._register(relation, snapshot_path)
        return snapshot_path is not None

    def _register(self, relation: Relation, path: str) -> None:
        if self._registered.get(relation) == path:
            return
        self._create_layer(relation.layer)
        table_name = self.name(relation)
        location = quote_literal(path)
        if self.spark.catalog.tableExists(table_name):
            self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {table_name} {_build_ddl_clause(relation)} LOCATION {location}"
            )
        self._registered[relation] = path

    def _create_layer(self, layer: str) -> None:
        if layer not in self._layers:
            location = quote_literal(f"{self.location}/{layer}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )
            self._layers.add(layer)
