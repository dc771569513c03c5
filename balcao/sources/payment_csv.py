"""Daily payment CSV files turned into the ``payment_rows`` and ``payment_files`` tables.

Each file has its own header: columns may come in any order, some senders
add columns and some omit one. Records are read by position, together with the
file they came from, and:

* the header of a file is its first record, and ``colunas`` its field names;
* each further record takes its values from the positions its own file's header
  gives each column name, so reordered files bind correctly; a column the
  file lacks is null;
* ``linha`` numbers the records of a file from 1 in file order. A file whose
  quoted fields all close on the line they open on is split among many tasks. One
  with line breaks in quoted fields is read by one task, record by record.
  Records are written once with their ids, and headers and numbers come from
  that copy: whatever the cluster does between two jobs, no line is lost or
  renumbered;
* ``payment_files`` lists every matched file, zero-byte ones included, with
  its size and modification time as the arrival time.

Values stay exactly as sent: an empty field is the empty string. Header names
can't contain line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.operators.joins import checked_broadcast, materialize
from balcao.sources.tables import PAYMENT_FILES, PAYMENT_ROWS


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Path, modification time and size of every file matching ``paths``, zero-byte files included.

    A folder stands for the files in it. Spark lists these and its tasks look up
    their sizes and times, so that folders may hold very many files. Only files
    named one by one and empty ones, which Spark's file sources skip, are looked
    up through the Hadoop file system of the session.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders, single = set(), []
    for pattern in paths:
        path = files.Path(pattern)
        for match in path.getFileSystem(conf).globStatus(path) or []:
            if match.isDirectory():
                folders.add(match.getPath().toString())
            elif match.getPath().getName()[0] not in "._":
                single.append(match)
    filled = None
    if folders:
        inside = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([_as_pattern(f) for f in folders])
        direct = F.regexp_replace("path", "/[^/]*$", "").isin([*folders])
        filled = materialize(inside.where(direct).select("path", F.unix_millis("modificationTime").alias("mtime"), "length"))
        names = spark.createDataFrame([(unquote(f),) for f in _input_files(inside)], "path string").where(direct)
        for empty in names.join(filled, "path", "left_anti").collect():
            path = files.Path(empty.path)
            single.append(path.getFileSystem(conf).getFileStatus(path))
    found = [(f.getPath().toString(), f.getModificationTime(), f.getLen()) for f in single]
    listing = spark.createDataFrame(found, "arquivo string, mtime long, tamanho_bytes long")
    return (listing.union(filled) if filled else listing).distinct().select(
        "arquivo",
        F.timestamp_millis("mtime").cast("timestamp_ntz").alias("recebido_em"),
        F.col("tamanho_bytes").cast("bigint"),
    )


def _input_files(read: DataFrame) -> list[str]:
    """The files that ``read`` is made from, empty ones included, spelled as in ``_metadata.file_path``."""
    return [re.sub("^([^:/]+):///", r"\1:/", f) for f in read.inputFiles()]


def _as_pattern(path: str) -> str:
    """A pattern that matches ``path`` alone."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


# The name of a file, with its extension as a group.
_NAME = r"[^/]+?(\.[^./]*)?\Z"


def files_alike(path: Column | str) -> Column:
    """The folder of a file and its extension, written as a pattern: ``folder/*.csv``."""
    return F.regexp_replace(path, _NAME, "*$1")


def _source_file() -> Column:
    """The file a row was read from, spelled as in :func:`list_files`: file sources escape spaces and the like."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def _without(read: DataFrame, others: Sequence[str] | None) -> DataFrame:
    """``read`` without the files ``others``, which Spark leaves out before it reads any."""
    return read.where(~F.col("_metadata.file_path").isin([*others])) if others else read


# A quoted field that is closed, from comma to comma.
_CLOSED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'


def _survey(spark: SparkSession, paths: Sequence[str], others: Sequence[str] | None) -> DataFrame:
    """For each file that isn't blank its escaped path ``file``, whether it is ``splittable``, and ``width``, an upper bound of its header's fields.

    Every line of a splittable file is a record: no quoted field is open at its
    end, it isn't made of white space alone, and all lines end alike.
    """
    lines = _without(spark.read.option("lineSep", "\n").option("recursiveFileLookup", others is not None).text(paths), others)
    line = F.regexp_replace("value", r"\r\z", "")
    closed = ~F.regexp_replace(line, _CLOSED_FIELD, "").contains('"')
    spaces = line.rlike(r"^[\x00-\x20]+\z")
    first = F.regexp_extract("value", "[^\r]+", 0)
    header = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    read = lines.select(
        F.col("_metadata.file_path").alias("file"),
        (closed & ~spaces & ~line.contains("\r")).alias("whole"),
        F.col("value").endswith("\r").alias("returns"),
        F.when(first != "", header).alias("at"),
        F.size(F.split(first, ",")).alias("fields"),
    )
    found = read.groupBy("file").agg(
        (F.every("whole") & (F.every("returns") | ~F.some("returns"))).alias("splittable"), F.min_by("fields", "at").alias("width")
    )
    return found.where("width is not null")


def _records(spark: SparkSession, paths: Sequence[str], others: Sequence[str] | None = None) -> DataFrame:
    """Every record of every file as ``arquivo``, ``_fields``, ``_block`` (where its part of the file begins) and ``_id`` (ascending within a part).

    With ``others``, ``paths`` are folders that are read with all folders in them, but for these files.
    """
    survey = materialize(_survey(spark, paths, others))
    width = survey.agg(F.max("width")).first()[0] or 1
    names = [f"_c{i}" for i in range(width)]
    # Names of files, which the listing of files holds as well.
    unsplit = [r.file for r in survey.where("not splittable").select("file").collect()]

    def read(split: bool) -> DataFrame:
        records = (
            spark.read.schema(", ".join(f"{n} string" for n in names))
            .option("multiLine", not split)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .option("nullValue", "\u0000")
            .option("recursiveFileLookup", others is not None)
            .csv(paths)
        )
        # Spark leaves out the other files before it reads any.
        chosen = F.col("_metadata.file_path").isin(unsplit)
        block = F.col("_metadata.file_block_start").alias("_block")
        return _without(records, others).where(~chosen if split else chosen).select(
            _source_file().alias("arquivo"), F.array(*names).alias("_fields"), block, F.monotonically_increasing_id().alias("_id")
        )

    return materialize(read(True).union(read(False)) if unsplit else read(True))


def ingest_payment_csv(
    spark: SparkSession, paths: str | Sequence[str] = (), alike: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read payment CSV files; return ``(rows, files)`` with the columns of ``payment_rows`` and ``payment_files``.

    ``paths`` are files, folders of files or patterns. To read many files, give
    instead values of :func:`files_alike`: Spark then lists their folders, not
    each file by itself.
    """
    paths, others = [paths] if isinstance(paths, str) else list(paths), None
    if alike is not None:
        paths, wanted = sorted({_as_pattern(a.rpartition("/")[0]) for a in alike}), set(alike)
        found = _input_files(spark.read.option("recursiveFileLookup", True).text(paths))
        others = [f for f in found if re.sub(_NAME, r"*\1", unquote(f)) not in wanted]
    records = _records(spark, paths, others)
    blocks = records.groupBy("arquivo", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_size"), F.min_by("_fields", "_id").alias("_start"))
    in_file = Window.partitionBy("arquivo").orderBy("_block")  # a row for each part of a file
    before = F.coalesce(F.sum("_size").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("arquivo", "_block", (before - F.col("_first")).alias("_shift"), F.first("_start").over(in_file).alias("_header"))
    named = F.array_max(F.transform("_header", lambda name, i: F.when(name.isNotNull(), i + 1)))  # fields up to the last name
    header = F.transform(F.slice("_header", 1, F.coalesce(named, F.lit(0))), lambda name: F.coalesce(F.ltrim(name, F.lit("﻿")), F.lit("")))
    parts, _ = checked_broadcast(blocks.select("arquivo", "_block", "_shift", header.alias("colunas")))

    headers = parts.groupBy("arquivo").agg(F.first("colunas").alias("colunas"))  # the same in every part
    listed = list_files(spark, paths)
    files = (listed if alike is None else listed.where(files_alike("arquivo").isin([*alike]))).join(headers, "arquivo", "left")
    files = files.withColumn("colunas", F.coalesce("colunas", F.array().cast("array<string>")))
    data = records.join(parts, ["arquivo", "_block"]).withColumn("linha", F.col("_id") + F.col("_shift")).where("linha > 0")

    def pick(name: str) -> Column:
        at = F.array_position("colunas", F.lit(name)).cast("int")
        return F.when(at > 0, F.coalesce(F.try_element_at("_fields", at), F.lit("")))

    values = [pick(c).alias(c) for c in PAYMENT_ROWS if c not in ("arquivo", "linha")]
    return data.select("arquivo", "linha", *values), files.select(*[F.col(c).cast(t).alias(c) for c, t in PAYMENT_FILES.items()])
