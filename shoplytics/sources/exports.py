"""Readers for the user exports and the product catalog.

Every reader keeps the input order of rows: ``file_path`` and ``row_index``
come from Parquet's hidden ``_metadata`` column, and ``row_no`` numbers all
rows of one export from 0 in (file path, row position) order. ``row_no`` is
computed from per-file row counts (one small aggregate, broadcast as a
file -> offset table) instead of a global sort, so it scales with the number
of files rather than the number of rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, IntegralType, LongType, MapType,
                               NumericType, StringType, StructType)
from pyspark.sql.pandas.types import from_arrow_schema

from shoplytics.functions.bind import let, select_once
from shoplytics.functions.dates import parse_wallclock
from shoplytics.functions.json import (as_array, as_integer, as_number, as_text,
                                       object_fields, strict_json, variant_is_null)
from shoplytics.functions.stats import nan_to_null
from shoplytics.session import configure

UNKNOWN = "未知"  # default category, payment method and status: "unknown"

SHOPPER_COLUMNS = [
    "id", "user_name", "fullname", "email", "age", "income", "gender", "country",
    "address", "phone_number", "is_active", "credit_score", "last_login",
    "registration_date", "purchase_history", "login_history",
]


def _position() -> list[Column]:
    return [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index")]


def _file_names(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files at ``path``, a file or a folder, without opening them."""
    return (spark.read.schema("id bigint").option("pathGlobFilter", "*.parquet")
            .parquet(path).inputFiles())


def _inexact_numbers(footer: pq.FileMetaData) -> list[str]:
    """Columns of whole numbers that a double may not hold, by the footer's smallest and largest values."""
    found = set()
    for group in range(footer.num_row_groups):
        for at in range(footer.num_columns):
            column = footer.row_group(group).column(at)
            if column.physical_type == "INT64":
                known = column.statistics
                if known is None or not known.has_min_max and known.null_count != column.num_values or known.has_min_max and isinstance(
                        known.max, int) and max(abs(known.min), abs(known.max)) > 2**53:
                    found.add(column.path_in_schema)
    return sorted(found)


def _open_table(source: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(source, buffer_size=1 << 20, page_checksum_verification=True)


def _count_rows(table: pq.ParquetFile) -> int:
    """Read all data in small pieces, so that memory grows neither with the file nor with its row groups."""
    return sum(part.num_rows for part in table.iter_batches(4096, use_threads=False))


def check_files(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """What the ``*.parquet`` files at ``path`` hold by their footers, each read in a task.

    Returns ``file``, ``row_count``, ``columns``, ``schema`` (as JSON), ``inexact``
    (columns of whole numbers too large for a double) and ``reason``, which says why a
    file cannot be read and is null for the others. With ``whole`` all data is read too,
    so damage behind a good footer is found.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name in batch.column("file").to_pylist():
                try:
                    files, place = fs.FileSystem.from_uri(name)
                    with files.open_input_file(place) as source:
                        table = _open_table(source)
                        stored = from_arrow_schema(table.schema_arrow, prefer_timestamp_ntz=True)
                        rows.append({"file": name, "row_count": table.metadata.num_rows, "columns": stored.names, "schema": stored.json(), "inexact": _inexact_numbers(table.metadata)})
                        if whole and _count_rows(table) != table.metadata.num_rows:
                            raise OSError("holds fewer rows than its footer says")
                except (OSError, ValueError, pa.ArrowException) as error:
                    rows = [row for row in rows if row["file"] != name] + [{"file": name, "reason": str(error).strip() or type(error).__name__}]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("row_count", pa.int64()), ("columns", pa.list_(pa.string())), ("schema", pa.string()),
                        ("inexact", pa.list_(pa.string())), ("reason", pa.string())])
    names = [(name,) for name in _file_names(spark, path)]
    listed = spark.createDataFrame(names, "file string").repartition(max(1, min(len(names), 10_000)), "file")
    return listed.mapInArrow(described, "file string, row_count bigint, columns array<string>, schema string, inexact array<string>, reason string")


def _common_type(types: set[DataType], inexact: bool) -> DataType:
    """The type that holds a column's values from all files: as stored, a number, or text."""
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(t, IntegralType) for t in types):
        return LongType()
    return DoubleType() if all(isinstance(t, NumericType) for t in types) and not inexact else StringType()


def _as_type(name: str, stored: DataType, wanted: DataType) -> Column:
    if stored == wanted:
        return F.col(name)
    nested = isinstance(stored, (ArrayType, MapType, StructType))
    return (F.to_json(name) if nested else F.col(name).cast(wanted)).alias(name)


def read_sound_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The files that :func:`check_files` found readable as one table, matched by column name.

    Files of one schema are read together. A column stored with several types becomes
    a number if all are numbers that a double holds exactly, else text. Adds ``file_path`` and ``row_index``.
    """
    groups = (files.where("reason IS NULL").groupBy("schema")
              .agg(F.sort_array(F.collect_list("file")).alias("names"), F.array_distinct(F.flatten(F.collect_list("inexact"))).alias("inexact"))
              .orderBy("schema").collect())  # the names of all files, which the reader lists on the driver anyway
    if not groups:
        raise FileNotFoundError("none of the files can be read")
    schemas = [StructType.fromJson(json.loads(group.schema)) for group in groups]
    inexact = {name for group in groups for name in group.inexact}
    types: dict[str, set[DataType]] = {}
    for field in (field for schema in schemas for field in schema):
        types.setdefault(field.name, set()).add(field.dataType)
    parts = [spark.read.schema(schema).parquet(*group.names)
             .select(*[_as_type(f.name, f.dataType, _common_type(types[f.name], f.name in inexact)) for f in schema], *_position())
             for schema, group in zip(schemas, groups)]
    return reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)


def scan_parquet(spark: SparkSession, path: str, tolerant: bool = True) -> DataFrame:
    """Read one Parquet file or the ``*.parquet`` files of a directory, matched by column name.

    The result has every column that any file has, null where a file lacks it. Adds
    ``file_path`` and ``row_index`` (position inside the file). With ``tolerant`` a file
    without a readable footer is skipped whole. Damage behind a good footer ends the
    query with an error, never with a part of the file; :func:`check_files` finds it beforehand.
    """
    configure(spark)
    reader = (spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true")
              .option("ignoreCorruptFiles", "false"))
    try:
        df = reader.parquet(path).select("*", *_position())
    except Exception as error:
        if "CANNOT_MERGE" not in str(error) and not (tolerant and "CANNOT_READ_FILE_FOOTER" in str(error)):
            raise
        df = read_sound_files(spark, check_files(spark, path))
    return spread(df)


def merge_folder(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The sound files of an export folder as one table, matched by column name.

    ``files`` comes from :func:`check_files`. Absent columns are null, differing types
    widen, and NaN becomes null.
    """
    df = spread(read_sound_files(spark, files)).drop("file_path", "row_index")
    return df.select(*[nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
                       for f in df.schema])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over all cores when the scan yields fewer splits than cores.

    Decoding the JSON documents is CPU-bound; a few large files would
    otherwise leave most cores idle. With many input splits (the normal case
    for large exports) the scan is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def with_row_no(df: DataFrame) -> DataFrame:
    """Add ``row_no``: rows numbered from 0 in (file_path, row_index) order."""
    per_file = df.groupBy("file_path").agg((F.max("row_index") + 1).alias("_n"))
    before = Window.orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_path", F.coalesce(F.sum("_n").over(before), F.lit(0))
                              .cast("bigint").alias("_offset"))
    # One row per input file: bounded by the file listing, not by the data.
    return (df.join(F.broadcast(offsets), "file_path")
              .withColumn("row_no", F.col("_offset") + F.col("row_index"))
              .drop("_offset"))


def read_shoppers(spark: SparkSession, path: str, row_no: bool = False) -> DataFrame:
    """The current user export with its stored columns plus input-order columns."""
    df = scan_parquet(spark, path)
    return with_row_no(df) if row_no else df


def shopper_columns(df: DataFrame) -> list[str]:
    """The stored export columns of ``df``, without the input-order helpers."""
    return [c for c in df.columns if c not in ("file_path", "row_index", "row_no")]


def file_manifest(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per Parquet file of each named export: rows and column names, null if it cannot be read."""
    parts = [check_files(spark, path).select(F.lit(table).alias("table_name"), _same_path(F.col("file")).alias("file_path"), "row_count", "columns")
             for table, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def _same_path(p):
    """One spelling for local file URIs (``file:///x`` and ``file:/x`` name the same file)."""
    return F.regexp_replace(p, "^file:/+", "file:/")


def load_catalog(spark: SparkSession, path: str, names: bool = False) -> DataFrame:
    """One lookup row per product id; the entry with the greatest entry_no wins.

    Null ids are skipped, a null category becomes 未知 and a null price 0.
    ``names`` adds the product's ``name``. Fails when the catalog cannot be read.
    """
    raw, extra = spark.read.parquet(path), ["name"] if names else []
    return (raw.where(F.col("id").isNotNull())
               .groupBy("id")
               .agg(F.max_by(F.struct("category", "price", *extra), "entry_no").alias("e"))
               .select(F.col("id").cast("bigint").alias("id"),
                       F.coalesce(F.col("e.category"), F.lit(UNKNOWN)).alias("category"),
                       F.coalesce(F.col("e.price").cast("double"), F.lit(0.0)).alias("price"), *[f"e.{c}" for c in extra]))


# --- decoding of the embedded purchase and login documents -----------------

LOGIN_FIELDS = ["avg_session_duration", "login_count"]


def _is_struct(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "struct"


def purchase_summary_struct(df: DataFrame, col: str = "purchase_history") -> Column:
    """struct<purchase_category, purchase_items_count, avg_price> from JSON text or a struct.

    The JSON must be one strict object; ``items`` absent counts 0, ``items``
    null or not an array nulls all three. The document is decoded once per
    row (all three fields come from one bound value).
    """
    if _is_struct(df, col):
        s = F.col(col)
        items = s["items"]
        ok = s.isNotNull() & items.isNotNull()
        return F.struct(F.when(ok, s["categories"].cast("string")).alias("purchase_category"),
                        F.when(ok, F.size(items).cast("bigint")).alias("purchase_items_count"),
                        F.when(ok, nan_to_null(s["avg_price"].cast("double"))).alias("avg_price"))

    def fields(obj: Column) -> Column:
        def with_items(arr: Column) -> Column:
            ok = obj.isNotNull() & (obj["items"].isNull() | arr.isNotNull())
            return F.struct(F.when(ok, as_text(obj["categories"])).alias("purchase_category"),
                            F.when(ok, F.coalesce(F.size(arr), F.lit(0)).cast("bigint")).alias("purchase_items_count"),
                            F.when(ok, as_number(obj["avg_price"])).alias("avg_price"))
        return let(as_array(obj["items"]), with_items)

    return let(object_fields(strict_json(col), ["categories", "items", "avg_price"]), fields)


def login_summary_struct(df: DataFrame, col: str = "login_history") -> Column:
    """struct<avg_session_duration (a JSON number), login_count (a JSON integer)>."""
    if _is_struct(df, col):
        s = F.col(col)
        return F.struct(nan_to_null(s["avg_session_duration"].cast("double")).alias("avg_session_duration"),
                        s["login_count"].cast("bigint").alias("login_count"))
    return let(object_fields(strict_json(col), LOGIN_FIELDS),
               lambda obj: F.struct(as_number(obj["avg_session_duration"]).alias("avg_session_duration"),
                                    as_integer(obj["login_count"]).alias("login_count")))


PURCHASE_SUMMARY = ["purchase_category", "purchase_items_count", "avg_price"]
LOGIN_SUMMARY = ["avg_session_duration", "login_count"]
_EMPTY_TYPES = {"purchase_category": "string", "purchase_items_count": "bigint", "avg_price": "double",
                "avg_session_duration": "double", "login_count": "bigint"}


def with_summaries(df: DataFrame, keep: list, purchase: bool = True, login: bool = True) -> DataFrame:
    """``keep`` plus the decoded purchase and/or login summary columns.

    Each document is decoded once per row, and the decoded values are
    generated columns, so later filters on them do not decode again.
    """
    computed = {}
    if purchase and "purchase_history" in df.columns:
        computed["_ps"] = purchase_summary_struct(df)
    if login and "login_history" in df.columns:
        computed["_ls"] = login_summary_struct(df)
    staged = select_once(df, keep, computed) if computed else df.select(*keep)
    names = [c for c in staged.columns if c not in ("_ps", "_ls")]
    out = [F.col(f"`{c}`") for c in names]
    for key, wanted, cols in (("_ps", purchase, PURCHASE_SUMMARY), ("_ls", login, LOGIN_SUMMARY)):
        if not wanted:
            continue
        for c in cols:
            out.append(F.col(f"{key}.{c}").alias(c) if key in staged.columns
                       else F.lit(None).cast(_EMPTY_TYPES[c]).alias(c))
    return staged.select(*out)


def _typed_timestamp(df: DataFrame, name: str):
    if name not in df.columns:
        return F.lit(None).cast("timestamp_ntz")
    t = df.schema[name].dataType.typeName()
    if t == "string":
        return parse_wallclock(F.col(name))
    if t in ("timestamp", "timestamp_ntz", "date"):
        return F.col(name).cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


EXPORT_TYPES = {
    "id": "bigint", "user_name": "string", "fullname": "string", "email": "string",
    "age": "int", "gender": "string", "country": "string", "address": "string",
    "phone_number": "string", "is_active": "boolean", "credit_score": "int",
}


def normalize_export(df: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One export in the common typed layout of :func:`read_user_exports`, after the columns named in ``keep``."""
    cols = [*keep, F.lit(source).alias("source")]
    for name, t in EXPORT_TYPES.items():
        if name in df.columns:
            cols.append(F.col(name).try_cast(t).alias(name))
        else:
            cols.append(F.lit(None).cast(t).alias(name))
        if name == "age":
            income = (nan_to_null(F.col("income").try_cast("double"))
                      if "income" in df.columns else F.lit(None).cast("double"))
            cols.append(income.alias("income"))
    cols.append(_typed_timestamp(df, "last_login").alias("last_login"))
    cols.append(_typed_timestamp(df, "registration_date").alias("registration_date"))
    return with_summaries(df, cols)


def read_user_exports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All named exports as one typed table, matched by column name.

    Each export is read on its own (stored types differ between exports, so a
    merged Parquet schema would fail) and normalized, then the results are
    concatenated with ``unionByName``.
    """
    out = None
    for source, path in paths.items():
        part = normalize_export(scan_parquet(spark, path), source)
        out = part if out is None else out.unionByName(part)
    return out
