"""Parquet and CSV format definitions for reading and writing tables."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the options needed for a lossless round trip."""

    name: str
    write_options: dict[str, object] = field(default_factory=dict)
    read_options: dict[str, object] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)


PARQUET = FileFormat("parquet")

# Database export dialect: quotes are doubled, unquoted empty fields are null, "" is an empty string.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        # Multiline CSV files are not splittable across tasks, so keep them small.
        "maxRecordsPerFile": 1_000_000,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Spark reads both unquoted empty fields and strings equal to nullValue as null. Use a
        # sentinel that never occurs in the data so that empty strings are preserved.
        "nullValue": uuid.uuid4().hex,
    },
)
