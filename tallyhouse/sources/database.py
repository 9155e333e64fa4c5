"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from tallyhouse.session import is_local_mode
from tallyhouse.sources.storage import Location

BATCH_ROWS = 1000
SETTING_PREFIX = "spark.tallyhouse.database."

_MAX_LOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database with caller-supplied connection settings.

    Attributes:
        url: JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of concurrent connections per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Create an instance from the ``spark.tallyhouse.database.*`` settings, or return None if no URL is set."""
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = options.pop("url", None)
        return cls(spark, url, options) if url else None

    @classmethod
    def embedded(cls, directory: Location) -> Database:
        """Create an embedded Derby database for testing exports in local mode."""
        parsed_uri = urlsplit(directory.uri)
        if not is_local_mode(directory.spark) or parsed_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"an embedded database needs one machine and a local folder; set {SETTING_PREFIX}url"
            )
        directory.spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{parsed_uri.path}/derby.log"
        )
        return cls(
            directory.spark, f"jdbc:derby:{parsed_uri.path}/database;create=true"
        )

    def read(
        self, table: str, split_by: str | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the date or numeric column `split_by` if given.

        Ranges have equal width by default. For a numeric column, pass a similarly distributed DataFrame
        as `like` to balance the partitions using its quantiles.
        """
        if like is not None:
            probabilities = [i / self.connections for i in range(1, self.connections)]
            if bounds := sorted(
                set(map(round, like.approxQuantile(split_by, probabilities, 0.01)))
            ):
                column = self._quoted(split_by)
                inner_ranges = (
                    f"{column} >= {low} and {column} < {high}"
                    for low, high in pairwise(bounds)
                )
                ranges = [
                    f"{column} < {bounds[0]} or {column} is null",
                    *inner_ranges,
                    f"{column} >= {bounds[-1]}",
                ]
                return self._reader().jdbc(self.url, table, predicates=ranges)
        low, high = self._extremes(table, split_by) if split_by else (None, None)
        if low is None:
            return self._reader(dbtable=table).load()
        ranges = {"partitionColumn": split_by, "lowerBound": low, "upperBound": high}
        return self._reader(
            dbtable=table, numPartitions=self.connections, **ranges
        ).load()

    def row_count(self, table: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        return int(
            self._reader(query=f"select count(*) as row_total from {table}")
            .load()
            .first()[0]
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows by column name, creating the table if it does not exist."""
        self._writer(table, df).mode("append").save()

    def refresh(self, table: str, df: DataFrame) -> None:
        """Truncate a table and reload it from `df`, preserving its definition, indexes and grants."""

        def truncate_and_load() -> int:
            self._writer(table, df).mode("overwrite").option("truncate", True).save()
            return self.row_count(table)

        self._load_exactly(table, df.count(), truncate_and_load)

    def replace_months(self, table: str, df: DataFrame) -> None:
        """Replace a table's rows for each `period` in `df`, creating the table if it does not exist."""
        counts = dict(df.groupBy("period").count().collect())
        self.append(table, df.limit(0))

        def delete_and_insert() -> int:
            self._execute(
                [
                    f"delete from {table} where {self._quoted('period')} = {{d '{month}'}}"
                    for month in counts
                ]
            )
            count_before_insert = self.row_count(table)
            self.append(table, df)
            return self.row_count(table) - count_before_insert

        self._load_exactly(table, sum(counts.values()), delete_and_insert)

    def _load_exactly(
        self, table: str, expected_count: int, load: Callable[[], int]
    ) -> None:
        """Run `load` until it inserts the expected number of rows, up to `_MAX_LOAD_ATTEMPTS` times.

        Each task commits independently, so a task retried after executor loss can insert duplicates.
        """
        for _ in range(_MAX_LOAD_ATTEMPTS):
            if (loaded_count := load()) == expected_count:
                return
            log.warning(
                "table %s got %d rows instead of %d",
                table,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not load exactly {expected_count} rows into table {table}"
        )

    def _execute(self, statements: Iterable[str]) -> None:
        """Execute SQL that Spark's JDBC writer does not support, using the same connection factory as the writer."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {"url": self.url, **self.options, "dbtable": "unused"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            for sql in statements:
                with closing(connection.createStatement()) as statement:
                    statement.executeUpdate(sql)

    def _extremes(self, table: str, column: str) -> tuple:
        """Return a column's min and max, computed in the database to avoid fetching the rows."""
        quoted = self._quoted(column)
        return (
            self._reader(
                query=f"select min({quoted}) as low, max({quoted}) as high from {table}"
            )
            .load()
            .first()
        )

    def _quoted(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _reader(self, **options: object) -> DataFrameReader:
        defaults = {
            "url": self.url,
            "fetchsize": BATCH_ROWS,
            "preferTimestampNTZ": True,
        }
        return self.spark.read.format("jdbc").options(
            **{**defaults, **self.options, **options}
        )

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        defaults = {"url": self.url, "batchsize": BATCH_ROWS}
        # Limit connections by repartitioning; the JDBC numPartitions option would also reduce upstream parallelism.
        writer = df.repartition(self.connections).write.format("jdbc")
        return writer.options(**{**defaults, **self.options, "dbtable": table})
