"""Storage for the serving tables: Parquet directories by default, or any installed Spark connector.

The format and its options, including credentials, are read from the session configuration:

``spark.spokewise.sink.format``
    The data source, such as ``parquet``, ``orc``, ``jdbc`` or ``mongodb``.
``spark.spokewise.sink.location``
    The root directory of the tables. Defaults to the job's output directory.
``spark.spokewise.sink.history``
    If ``true``, every observation is also written to a ``telemetry`` table in the store.
``spark.spokewise.sink.tableOption``
    For connectors that take no path, the option that names the table (``dbtable``, ``collection``).
``spark.spokewise.sink.option.<name>``
    An option passed to the connector.
``spark.spokewise.sink.optionFromEnv.<name>``
    The environment variable to read an option's value from, which keeps secrets out of the configuration.
"""

import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokewise.parallel import run_concurrently
from spokewise.sources.files import Location
from spokewise.sources.stored import StagingArea, write_parquet

_log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.spokewise.sink."
# The primary key that document stores add to every row.
STORE_KEY = "_id"
_MISSING_TABLE_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)
# Options that make text formats preserve microseconds, surrounding whitespace, line breaks and empty strings.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
_LOSSLESS_OPTIONS_BY_FORMAT = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**_TIMESTAMP_OPTIONS, **_TEXT_OPTIONS, "nullValue": r"\N"},
}
# Text formats are uncompressed by default. Gzip is not splittable, so cap the rows per file to keep reads parallel.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}
_COMPRESSION_OPTIONS_BY_FORMAT = {"json": _GZIP_OPTIONS, "csv": _GZIP_OPTIONS}


@dataclass(frozen=True)
class ServingStore:
    """Reads and writes named tables under ``root``, or in the database specified by the connector options."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    table_option: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    holds_history: bool = False

    @classmethod
    def configured(cls, spark: SparkSession, output_dir: str) -> "ServingStore":
        """Create a store from the session configuration."""
        settings = _extract_prefixed_settings(spark.conf.getAll, SETTINGS_PREFIX)
        secrets = {
            name: os.environ[env_var]
            for name, env_var in _extract_prefixed_settings(
                settings, "optionFromEnv."
            ).items()
        }
        return cls(
            spark,
            settings.get("location", output_dir),
            settings.get("format", cls.format),
            settings.get("tableOption"),
            {**_extract_prefixed_settings(settings, "option."), **secrets},
            settings.get("history", "false").lower() == "true",
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. An empty DataFrame leaves it empty but readable.

        The new data is staged before the old data is removed. If a write fails at any point, :meth:`read`
        still returns a complete old or new version, and the next write finishes the pending overwrite.
        """
        if self._may_exist(name) or self._staging(name).is_pending():
            self._publish(name)
            write_parquet(df, self._staging(name).path, "overwrite")
            self._staging(name).commit()
            self._publish(name, df.schema)
        else:
            df.write.format(self.format).options(**self._options(name)).save()
        _log.info("replaced serving table %s", name)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to a table. File-based stores partition it by the ``partition_by`` column.

        These tables keep growing, so text files are gzipped unless the ``compression`` option is set.
        """
        self._publish(name)
        is_partitioned = partition_by and not self.table_option
        writer = (
            df.hint("rebalance", partition_by).write.partitionBy(partition_by)
            if is_partitioned
            else df.write
        )
        writer = writer.format(self.format).options(
            **_COMPRESSION_OPTIONS_BY_FORMAT.get(self.format, {})
        )
        writer.options(**self._options(name)).mode("append").save()

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, dropping ``STORE_KEY``. If it does not exist, return an empty DataFrame with ``schema``."""
        if self._staging(name).is_pending():
            return self.spark.read.parquet(self._staging(name).path).drop(STORE_KEY)
        try:
            if self._may_exist(name):
                reader = self.spark.read.options(**self._options(name))
                return reader.load(
                    format=self.format, schema=None if self.table_option else schema
                ).drop(STORE_KEY)
        except AnalysisException as error:
            if error.getCondition() not in _MISSING_TABLE_ERRORS:
                raise
        return self.spark.range(0).to(
            StructType.fromDDL(schema) if schema else StructType()
        )

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Open several tables concurrently and return them keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (partial(self.read, name) for name in names)
                ),
            )
        )

    def path_of(self, name: str) -> str | None:
        """Return a table's directory, or None for a database store."""
        return None if self.table_option else f"{self.root}/{name}"

    def _may_exist(self, name: str) -> bool:
        return (
            bool(self.table_option) or Location(self.spark, self.path_of(name)).exists()
        )

    def _publish(self, name: str, schema: StructType | None = None) -> None:
        if (staging := self._staging(name)).is_pending():
            staged_df = self.spark.read.load(staging.path, "parquet", schema)
            staged_df.write.format(self.format).options(**self._options(name)).mode(
                "overwrite"
            ).save()
            staging.close()

    def _staging(self, name: str) -> StagingArea:
        return StagingArea(self.spark, f"{self.root}/_staged/{name}")

    def _options(self, name: str) -> dict[str, str]:
        target_options = (
            {self.table_option: name}
            if self.table_option
            else {"path": self.path_of(name)}
        )
        return {
            **_LOSSLESS_OPTIONS_BY_FORMAT.get(self.format, {}),
            **self.options,
            **target_options,
        }


def _extract_prefixed_settings(
    settings: Mapping[str, str], prefix: str
) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
