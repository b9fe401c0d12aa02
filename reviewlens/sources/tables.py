"""Reading and writing the tables the jobs work on.

Every reader returns a lazy DataFrame over Parquet, so Catalyst prunes columns and pushes
filters into the scan. Writers use Spark's commit protocol: a table is either the old or
the new version, never a partial one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a raw review file (training or held-out side).
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("label", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

# Declared schema of the train/test-tagged review table.
TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("data_mode", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("review", T.StringType()),
    ]
)


FOOTERS_AT_ONCE = 16


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet file as a raw table of one semi-structured value per row.

    The single column ``data`` is a VARIANT object with one field per source column, each
    keeping its type, so ``variant_get(data, '$.label', 'int')`` reads a field back and a
    field that does not exist reads as NULL.
    """
    raw = spark.read.parquet(path)
    return raw.select(F.to_variant_object(F.struct(*raw.columns)).alias("data"))


def typed_from_records(records: DataFrame, schema: T.StructType = REVIEW_SCHEMA, column: str = "data") -> DataFrame:
    """Type a raw table of semi-structured values (see :func:`load_records`) back into
    columns: one ``variant_get`` per declared field; a missing field reads as NULL."""
    v = F.col(column)
    return records.select(*[F.variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields])


def register_tables(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Register tables of a data folder as temporary views under their own names, so SQL
    queries (and the ``clean_text`` SQL function) can be run over them."""
    for name in names:
        load_table(spark, data_dir, name).createOrReplaceTempView(name)


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``ValueError`` naming the first declared column that is missing or mistyped."""
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"column {field.name!r} is missing (declared {field.dataType.simpleString()})")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"column {field.name!r} has type {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def load_typed(spark: SparkSession, path: str, schema: T.StructType = REVIEW_SCHEMA) -> DataFrame:
    """Read a table with its declared schema, refusing one whose columns or types differ in any of
    its files.

    The check reads only the Parquet footers, before any row is scanned: on the executors, for
    several files at a time.
    """
    df = spark.read.parquet(path)
    files = df.inputFiles()
    if len(files) < 2:
        check_schema(df.schema, schema)
    else:
        # The schema of a folder is that of one of its files. Others are read as if they had it too.
        reader = spark.read.option("basePath", path)

        def check(file: str) -> None:
            try:
                check_schema(reader.parquet(file).schema, schema)
            except ValueError as error:
                raise ValueError(f"{file}: {error}") from None

        with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
            list(pool.map(check, files))
    return df.select(*[F.col(f.name) for f in schema.fields])


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` from a query and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_tables(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, DataFrame]:
    """Save several independent tables at once (``name -> (query, path)``) and return them
    read back. The writes are submitted as concurrent Spark jobs, so small tables do not
    wait for each other's commit; each write is still atomic on its own."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(save_table, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create (or replace with) an empty table with a declared schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append query results to a typed table, cast to the declared schema, in column order."""
    df.to(schema).write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a table written by :func:`save_table` or :func:`append_rows`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
