"""Readers and writers: delimited text, JSON, Parquet, ORC, XML, tables, JDBC, whole
files, API payloads, and the common save patterns. Thin where Spark already does the
work; the value added is declared schemas, quarantine of bad rows, lineage columns and
layouts that stay efficient at scale."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import normalize_name
from tidewater.operators.dimensions import null_safe_join

PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
CORRUPT = "_corrupt_record"


# ------------------------------------------------------------------ delimited text

def scan_csv(spark: SparkSession, path, header: bool = True, infer_schema: bool = True,
             sampling_ratio: float | None = None) -> DataFrame:
    """CSV with a header and inferred types (inference reads the data once more)."""
    r = spark.read.option("header", header).option("inferSchema", infer_schema)
    if sampling_ratio:
        r = r.option("samplingRatio", sampling_ratio)
    return r.csv(path)


def scan_csv_schema(spark: SparkSession, path, schema: T.StructType | str, header: bool = True,
                    delimiter: str = ",") -> DataFrame:
    """CSV against a declared schema: no inference pass."""
    return spark.read.schema(schema).option("header", header).option("sep", delimiter).csv(path)


def scan_csv_options(spark: SparkSession, path, schema=None, **options) -> DataFrame:
    """CSV with reader options such as ``nullValue``, ``dateFormat``, ``sep`` and ``quote``."""
    r = spark.read.options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def scan_csv_multichar(spark: SparkSession, path, sep: str = "||", schema=None, header: bool = True) -> DataFrame:
    """CSV whose separator has several characters."""
    return scan_csv_options(spark, path, schema, sep=sep, header=str(header).lower())


def scan_mixed_delimiters(spark: SparkSession, path, names: Sequence[str], pattern: str = r"[,;|]") -> DataFrame:
    """Lines using several separators at once: split each line on ``pattern``."""
    parts = F.split(F.col("value"), pattern, -1)
    return spark.read.text(path).select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def scan_text_table(spark: SparkSession, path, sep: str = "|") -> DataFrame:
    """First line names the columns; lines equal to it are dropped; values stay strings.

    The header is read once (one line) to name the columns; the body is split in Spark.
    """
    lines = spark.read.text(path)
    header = lines.first()["value"]
    names = [normalize_name(n, case="keep") for n in header.split(sep)]
    parts = F.split(F.col("value"), re.escape(sep), -1)
    body = lines.filter(F.col("value") != header)
    return body.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def scan_fixed_width(spark: SparkSession, path, widths: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Cut each line into fields of the given widths (trimmed)."""
    cols, pos = [], 1
    for w, n in zip(widths, names):
        cols.append(F.trim(F.substring("value", pos, w)).alias(n))
        pos += w
    return spark.read.text(path).select(*cols)


def scan_text(spark: SparkSession, path, whole: bool = False) -> DataFrame:
    """One row per line, or one row per file with its path."""
    df = spark.read.text(path, wholetext=whole)
    return df.select("value", F.col("_metadata.file_path").alias("file_path")) if whole else df


def scan_parse_modes(spark: SparkSession, path, schema: T.StructType, mode: str = "PERMISSIVE",
                     fmt: str = "csv", **options) -> DataFrame:
    """Keep (with a corrupt-record column), drop or fail on malformed rows.

    Spark parses only the columns a query reads, so which rows count as malformed can
    depend on the projection; ``scan_quarantine`` parses whole lines when that matters.
    """
    if mode not in PARSE_MODES:
        raise ValueError(mode)
    s = schema
    if mode == "PERMISSIVE" and CORRUPT not in schema.fieldNames():
        s = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.format(fmt).schema(s).option("mode", mode)
            .option("columnNameOfCorruptRecord", CORRUPT).options(**options).load(path))


def scan_quarantine(spark: SparkSession, path, schema: T.StructType, sep: str = ",", header: bool = True
                    ) -> tuple[DataFrame, DataFrame]:
    """Split a CSV into typed good rows and raw malformed lines with file and text.

    Each line is parsed as a whole with ``from_csv`` against the declared schema plus a
    corrupt-record field, so what counts as malformed does not depend on which columns
    a later query reads. A line also fails when it has more or fewer fields.
    """
    text = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("source_file"))
    if header:
        first = ",".join(schema.fieldNames()) if sep == "," else sep.join(schema.fieldNames())
        text = text.filter(F.col("value") != first)
    wide = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parsed = text.withColumn("_r", F.from_csv("value", wide.simpleString(), {
        "sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}))
    n_fields = F.size(F.split("value", f'{re.escape(sep)}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1))
    ok = F.col(f"_r.{CORRUPT}").isNull() & (n_fields == len(schema.fields))
    good = parsed.filter(ok).select(*[F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields], "source_file")
    bad = parsed.filter(~ok).select(F.col("value").alias("raw_line"), "source_file")
    return good, bad


# ------------------------------------------------------------------ other formats

def scan_json(spark: SparkSession, path, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_json_multiline(spark: SparkSession, path, schema=None, sampling_ratio: float | None = None) -> DataFrame:
    r = spark.read.option("multiLine", True)
    if sampling_ratio:
        r = r.option("samplingRatio", sampling_ratio)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_parquet(spark: SparkSession, path, merge_schema: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def scan_orc(spark: SparkSession, path) -> DataFrame:
    return spark.read.orc(path)


def scan_xml(spark: SparkSession, path, row_tag: str, schema=None) -> DataFrame:
    """XML records (one per ``row_tag`` element) as columns."""
    r = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def has_source(spark: SparkSession, fmt: str) -> bool:
    """Whether a data source (e.g. ``avro``, ``kafka``) is available in this session."""
    try:
        spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False


def io_avro_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Avro files; needs the spark-avro package on the cluster."""
    if not has_source(df.sparkSession, "avro"):
        raise RuntimeError("the avro data source is not available in this session")
    df.write.mode(mode).format("avro").save(path)


def io_avro_read(spark: SparkSession, path: str) -> DataFrame:
    if not has_source(spark, "avro"):
        raise RuntimeError("the avro data source is not available in this session")
    return spark.read.format("avro").load(path)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A catalog table by name, or files by location."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def scan_path_sql(spark: SparkSession, fmt: str, path: str, where: str | None = None) -> DataFrame:
    """Query files directly from SQL, e.g. ``SELECT * FROM parquet.`/data/x```."""
    q = f"SELECT * FROM {fmt}.`{path}`"
    return spark.sql(q + (f" WHERE {where}" if where else ""))


def scan_many_files(spark: SparkSession, paths: Sequence[str] | str, fmt: str = "parquet",
                    glob: str | None = None, recursive: bool = False, schema=None) -> DataFrame:
    """Several paths, a glob or an extension filter read as one table."""
    r = spark.read.format(fmt).option("recursiveFileLookup", recursive)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if schema is not None:
        r = r.schema(schema)
    return r.load(list(paths) if not isinstance(paths, str) else paths)


def scan_file_lineage(df: DataFrame, name: str = "source_file", full_path: bool = False) -> DataFrame:
    """Add the source file's name (or path) to every row of a file-based DataFrame."""
    return df.withColumn(name, F.col("_metadata.file_path" if full_path else "_metadata.file_name"))


def scan_file_inventory(spark: SparkSession, root: str, glob: str = "*", min_bytes: int = 0) -> DataFrame:
    """Landed files under ``root`` matching ``glob``, at least ``min_bytes`` long; file
    contents are not read (only the metadata columns are selected)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(root).select("path", "length", "modificationTime"))
    return files.filter(F.col("length") >= min_bytes)


def scan_jdbc(spark: SparkSession, url: str, table: str, split_col: str | None = None, lower: int = 0,
              upper: int = 0, partitions: int = 1, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table, read in ``partitions`` key ranges when ``split_col`` is given."""
    props = dict(properties or {})
    if split_col:
        return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def ingest_api_payloads(payloads: DataFrame, body_col: str, schema: T.StructType | str,
                        record_path: str | None = None, fmt: str = "json") -> DataFrame:
    """Landed REST responses (JSON or CSV bodies) as a typed table.

    With ``record_path`` (an array field of the body), one row per record element.
    """
    parsed = F.from_json(body_col, schema) if fmt == "json" else F.from_csv(body_col, schema if isinstance(
        schema, str) else schema.simpleString())
    out = payloads.withColumn("_body", parsed)
    if record_path:
        return out.select("*", F.inline(F.col(f"_body.{record_path}"))).drop("_body")
    return out.select("*", "_body.*").drop("_body")


def ingest_from_config(spark: SparkSession, config: Sequence[Mapping[str, str]], root: str) -> dict[str, str]:
    """Load each configured source ``{name, path, format}`` into a bronze table under
    ``root`` with cleaned column names; returns table name -> location."""
    out = {}
    for entry in config:
        fmt = entry.get("format", "csv")
        r = spark.read.format(fmt)
        if fmt == "csv":
            r = r.option("header", True).option("inferSchema", True)
        df = r.load(entry["path"])
        df = df.toDF(*[normalize_name(c) for c in df.columns])
        dst = f"{root}/{entry['name']}"
        df.write.mode("overwrite").parquet(dst)
        out[entry["name"]] = dst
    return out


# ------------------------------------------------------------------ sinks

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")


def sink_save_modes(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    if mode not in SAVE_MODES:
        raise ValueError(mode)
    df.write.mode(mode).format(fmt).save(path)


# Blanks around values and line breaks within them survive a write and a read with these options.
EXACT_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"'}


def sink_csv_compressed(df: DataFrame, path: str, sep: str = ",", codec: str = "gzip", header: bool = True,
                        mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**EXACT_CSV, header=header, sep=sep, compression=codec).csv(path)


def convert_format(spark: SparkSession, src: str, src_fmt: str, dst: str, dst_fmt: str,
                   read_options: Mapping[str, str] | None = None, write_options: Mapping[str, str] | None = None
                   ) -> DataFrame:
    """Convert a dataset among parquet, csv, json, orc and tsv (csv with a tab)."""
    rf, ro = ("csv", {"sep": "\t", "header": "true"}) if src_fmt == "tsv" else (src_fmt, {})
    wf, wo = ("csv", {"sep": "\t", "header": "true"}) if dst_fmt == "tsv" else (dst_fmt, {})
    if rf == "csv":
        ro = {"header": "true", "inferSchema": "true", **EXACT_CSV, **ro}
    if wf == "csv":
        wo = {"header": "true", **EXACT_CSV, **wo}
    df = spark.read.format(rf).options(**{**ro, **(read_options or {})}).load(src)
    df.write.mode("errorifexists").format(wf).options(**{**wo, **(write_options or {})}).save(dst)
    back = {**EXACT_CSV, "header": "true", "inferSchema": "true", "sep": "\t" if dst_fmt == "tsv" else ","} if wf == "csv" else {}
    return spark.read.format(wf).options(**back).load(dst)


def sink_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> None:
    """One directory per key value. Rows are sorted by the keys inside each task so every
    task keeps one file open at a time."""
    df.sortWithinPartitions(*cols).write.mode(mode).partitionBy(*cols).parquet(path)


def sink_file_count(df: DataFrame, path: str, cols: Sequence[str] = (), single: bool = False,
                    mode: str = "overwrite", file_rows: int = 5_000_000) -> None:
    """One file per key value and about ``file_rows`` rows, so large keys are written by several tasks,
    or one file for a small result."""
    if single:
        df.coalesce(1).write.mode(mode).parquet(path)
        return
    files = df.groupBy(*cols).agg(F.ceil(F.count("*") / file_rows).alias("_files"))
    write_by_key(df, files, path, cols, mode, maxRecordsPerFile=file_rows)


def write_by_key(df: DataFrame, files: DataFrame, path: str, cols: Sequence[str], mode: str, **options) -> None:
    """Write one directory per value of ``cols``, with as many files as ``_files`` of ``files`` says for the value.

    Every file has a task of its own, so no task reads the rows of two. Its rows all go to one directory and
    are written as they come; sorting them by directory first would hold the whole file in memory.
    """
    spark = df.sparkSession
    earlier = Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    places = files.select(*cols, "_files", F.coalesce(F.sum("_files").over(earlier), F.lit(0)).alias("_first"))
    tasks = places.agg(F.max(F.col("_first") + F.col("_files"))).first()[0] or 1
    file = F.col("_first") + F.pmod(F.xxhash64(*df.columns), "_files")
    rows = null_safe_join(df, F.broadcast(places), cols, "inner").withColumn("_file", file.cast("int"))
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, "2")
    try:
        (rows.repartitionById(tasks, "_file").select(*df.columns)
         .write.mode(mode).options(**options).partitionBy(*cols).parquet(path))
    finally:
        spark.conf.set(writers, before)


def sink_dynamic_overwrite(df: DataFrame, path: str, cols: Sequence[str], dynamic: bool = True) -> None:
    """Replace only the partitions present in ``df`` (dynamic), or the whole table."""
    (df.sortWithinPartitions(*cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static").partitionBy(*cols).parquet(path))


def sink_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite") -> None:
    """Managed table, or external table at ``path``."""
    w = df.write.mode(mode).format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def sink_bucketed(df: DataFrame, name: str, n: int, cols: Sequence[str], path: str | None = None,
                  partition_cols: Sequence[str] = ()) -> None:
    """Bucket on a high-cardinality key so later joins on it avoid a shuffle, with one directory per few-valued key.

    Rows are dealt to the buckets first, so each bucket of a directory is one file.
    """
    w = df.repartition(n, *cols).write.mode("overwrite").format("parquet").bucketBy(n, *cols).sortBy(*cols)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties=None,
              batch_size: int = 10_000) -> None:
    props = {**(properties or {}), "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode=mode, properties=props)


def jdbc_table_exists(spark: SparkSession, url: str, table: str, properties=None) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=dict(properties or {})).schema
        return True
    except Exception as e:  # the database reports a missing table as an error on read
        if "does not exist" in str(e).lower() or "not found" in str(e).lower():
            return False
        raise


def load_staged(df: DataFrame, url: str, target: str, staging: str, keys: Sequence[str] | None = None,
                properties=None) -> None:
    """Load a warehouse table through a staging table.

    With ``keys`` the batch is upserted into the current target (merged in Spark); without,
    it replaces the target. The result goes to ``staging`` first and the target is then
    overwritten from staging, so the target is never read and written by one statement.
    Not atomic: a failure between the two writes leaves the complete result in staging.
    """
    from tidewater.operators.changes import merge_upsert

    spark = df.sparkSession
    props = dict(properties or {})
    result = df
    if keys and jdbc_table_exists(spark, url, target, props):
        result = merge_upsert(spark.read.jdbc(url, target, properties=props), df.select(
            *spark.read.jdbc(url, target, properties=props).columns), keys)
    result.write.jdbc(url, staging, mode="overwrite", properties=props)
    staged = spark.read.jdbc(url, staging, properties=props)
    staged.write.option("truncate", "true").jdbc(url, target, mode="overwrite", properties=props)


def io_avro(df_or_spark, path: str, mode: str = "errorifexists"):
    """Write a DataFrame as Avro, or read Avro when given a session (needs spark-avro)."""
    if isinstance(df_or_spark, DataFrame):
        return io_avro_write(df_or_spark, path, mode)
    return io_avro_read(df_or_spark, path)
