"""Load and query a relational database over JDBC."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, encode, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripflow import storage
from tripflow.functions.numbers import finite
from tripflow.session import create_empty_dataframe

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripflow.database.url"
MAX_CHUNK_ROWS = 100_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds the user, the password and any JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    chunk_rows: int = 10_000
    max_connections: int = 32

    def __post_init__(self):
        if not 1 <= self.chunk_rows <= MAX_CHUNK_ROWS:
            raise ValueError(f"chunk_rows must lie between 1 and {MAX_CHUNK_ROWS}")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.tripflow.database.url``.

        In local mode the setting is optional and defaults to an embedded Derby database, which
        other processes cannot access.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that the executors can reach"
            )
        temp_dir = storage.get_local_temp_dir()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{temp_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{temp_dir}/database;create=true")

    def query(self, sql: str, split_on_times: Sequence[str] = ()) -> DataFrame:
        """Push a query down to the database and return the result.

        With ``split_on_times``, the read is partitioned across connections by the seconds field of
        those timestamp columns. Unlike dates and IDs, which are skewed, seconds are evenly
        distributed and need no statistics.
        """
        predicates = self._slices(split_on_times) if split_on_times else None
        options = {"preferTimestampNTZ": "true", "fetchsize": str(self.chunk_rows)}
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) answer",
            predicates=predicates,
            properties=options | self.properties,
        )

    def replace_table(
        self, rows: DataFrame, table: str, text_width: int | None = None
    ) -> int:
        """Overwrite a table, writing each row exactly once, and return the row count.

        Rows are loaded into a staging table first. A task that fails after committing inserts
        duplicates on retry, so the staged row count is validated and the load is retried on a
        mismatch. Only a validated load is swapped in; until then readers see the old data.

        If ``text_width`` is given, string columns are created as ``VARCHAR(text_width)``.
        """
        staging_table = storage.unique_name(table)
        source_count = rows.count()
        try:
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._create(rows, staging_table, text_width)
                for group_df in self._parts(rows, text_width):
                    self._insert(group_df, staging_table)
                staged_count = self.query(
                    f"SELECT COUNT(*) AS stored FROM {staging_table}"
                ).first()[0]
                if staged_count == source_count:
                    self._swap(staging_table, table)
                    log.info("loaded %d rows into %s", source_count, table)
                    return source_count
                log.warning(
                    "sent %d rows for %s but it holds %d",
                    source_count,
                    table,
                    staged_count,
                )
            raise RuntimeError(
                f"could not load {table} exactly in {MAX_LOAD_ATTEMPTS} attempts"
            )
        finally:
            if self.has_table(staging_table):
                self._execute([f"DROP TABLE {staging_table}"])

    def with_portable_types(
        self, rows: DataFrame, text_width: int
    ) -> tuple[DataFrame, DataFrame]:
        """Cast columns to types that every database supports: BIGINT, 64-bit FLOAT, TIMESTAMP, text.

        Returns the valid rows, which this database can store unchanged, and the invalid rows: those
        with a string longer than ``text_width`` and, in Derby, those with a NaN or an infinity.
        """
        typed_df = rows.select(
            [rows[c.name].cast(_portable_type(c.dataType)) for c in rows.schema]
        )
        violations = [F.length(name) > text_width for name in _text_columns(typed_df)]
        if self._is_derby:
            # Derby measures string length in UTF-16 code units, and some characters take two.
            utf16_lengths = (
                F.length(encode(name, "UTF-16BE")) / 2
                for name in _text_columns(typed_df)
            )
            violations += [length > text_width for length in utf16_lengths]
            double_cols = [
                col(name) for name, dtype in typed_df.dtypes if dtype == "double"
            ]
            violations += [
                value.isNotNull() & finite(value).isNull() for value in double_cols
            ]
        is_invalid = reduce(or_, violations, lit(False)).eqNullSafe(True)
        return typed_df.filter(~is_invalid), typed_df.filter(is_invalid)

    def with_storable_numbers(self, rows: DataFrame) -> DataFrame:
        """Replace NaN and infinities with null if the database (Derby) cannot store them."""
        double_cols = [
            name for name, dtype in rows.dtypes if dtype == "double" and self._is_derby
        ]
        return rows.withColumns({name: finite(col(name)) for name in double_cols})

    def has_table(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted, optionally schema-qualified name."""
        schema, _, name = self._stored_spelling(table).rpartition(".")
        with closing(self._connect()) as connection:
            namespace = connection.getCatalog(), schema or connection.getSchema()
            with closing(
                connection.getMetaData().getTables(*namespace, name, None)
            ) as candidates:
                while candidates.next():
                    if candidates.getString("TABLE_NAME") == name:
                        return True
        return False

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby")

    def _slices(self, time_columns: Sequence[str]) -> list[str]:
        """Build predicates that partition rows by the sum of the columns' seconds, modulo 60."""
        quoted_cols = map(self._dialect().quoteIdentifier, time_columns)
        sum_expr = " + ".join(
            f"COALESCE({{fn SECOND({column})}}, 0)" for column in quoted_cols
        )
        minute_offsets = range(0, 60 * len(time_columns) + 1, 60)
        num_partitions = min(
            self.max_connections, self.spark.sparkContext.defaultParallelism, 60
        )
        return [
            " OR ".join(
                f"({sum_expr} >= {m + low} AND {sum_expr} < {m + high})"
                for m in minute_offsets
            )
            for low, high in pairwise(
                60 * i // num_partitions for i in range(num_partitions + 1)
            )
        ]

    def _create(self, rows: DataFrame, table: str, text_width: int | None) -> None:
        writer = create_empty_dataframe(self.spark, rows.schema).write
        if text_width and (string_cols := _text_columns(rows)):
            column_types = ", ".join(
                f"`{name}` VARCHAR({text_width})" for name in string_cols
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "overwrite", dict(self.properties))

    def _parts(self, rows: DataFrame, text_width: int | None) -> Iterator[DataFrame]:
        """Split the rows into as few insert groups as the database allows.

        Derby rejects the nulls that Spark sends for a VARCHAR column. As a workaround, rows are
        grouped by which string columns are null, and each group omits those columns.
        """
        string_cols = _text_columns(rows)
        if not (string_cols and text_width and self._is_derby):
            yield rows
            return
        null_mask = array(*(col(name).isNull() for name in string_cols))
        for (pattern,) in rows.select(null_mask).distinct().collect():
            null_cols = [name for name, is_null in zip(string_cols, pattern) if is_null]
            yield rows.filter(null_mask == lit(pattern)).drop(*null_cols)

    def _insert(self, rows: DataFrame, table: str) -> None:
        options = {"batchsize": self.chunk_rows, "numPartitions": self.max_connections}
        rows.write.options(**options).jdbc(
            self.url, table, "append", dict(self.properties)
        )

    def _swap(self, staging_table: str, table: str) -> None:
        drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
        rename_statement = self._dialect().renameTable(
            self._identifier(staging_table), self._identifier(table)
        )
        self._execute([*drop_statements, rename_statement])

    def _execute(self, statements: Sequence[str]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _stored_spelling(self, table: str) -> str:
        """Normalize an unquoted identifier to the case that the database stores it in."""
        with closing(self._connect()) as connection:
            if connection.getMetaData().storesUpperCaseIdentifiers():
                return table.upper()
            return (
                table.lower()
                if connection.getMetaData().storesLowerCaseIdentifiers()
                else table
            )

    def _identifier(self, table: str):
        *schemas, name = self._stored_spelling(table).split(".")
        jvm = self.spark._jvm
        namespace = self.spark.sparkContext._gateway.new_array(jvm.String, len(schemas))
        namespace[:] = schemas
        return jvm.org.apache.spark.sql.connector.catalog.Identifier.of(namespace, name)


def _text_columns(rows: DataFrame) -> list[str]:
    return [
        column.name for column in rows.schema if isinstance(column.dataType, StringType)
    ]


def _portable_type(dtype: DataType) -> DataType:
    if isinstance(dtype, IntegralType):
        return LongType()
    if isinstance(dtype, (FloatType, DoubleType)):
        return DoubleType()
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return dtype
    return StringType()
