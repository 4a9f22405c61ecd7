"""Read headed CSV files into typed tables, in parallel, with line breaks inside quoted cells.

Whether a line break ends a record depends on the number of quotes before it in
its file.  A first pass counts the quotes of each file block; from their sums
every block knows whether it begins inside a quoted cell, so all blocks of a
large file are cut into records side by side.  Only records that cross a
border between blocks are shuffled, to join their parts.

Every cell is read as text, missing-value tokens become null, and columns are
then typed: by the given schema (by name, values that do not convert become
null), or, without one, by checking in one aggregate pass which columns hold
only integers or only numbers.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Cell texts read as missing values.
MISSING_TOKENS = ("", "NA", "NULL", "None", "NaN", "nan", "N/A", "null")

_INT = r"^\s*[+-]?[0-9]+\s*$"
_NUM = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Records held before they are passed on.
BATCH = 4096


def records(spark: SparkSession, path: str) -> DataFrame:
    """``record`` (the text of each record, without its final line break) and ``header``, true for each file's first one."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
              .select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, place, open_lines, inside, part = [], None, [], False, ""
        for batch in batches:
            for file, block, starts_inside, line in zip(*(column.to_pylist() for column in batch.columns)):
                if place != (file, block):
                    if open_lines:
                        out.append((*place, "begin" if part != "end" else "middle", "\n".join(open_lines), header))
                    place, open_lines, inside = (file, block), [], starts_inside
                    part, header = ("end" if inside else ""), block == 0
                open_lines.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    out.append((file, block, part, "\n".join(open_lines), header))
                    open_lines, part, header = [], "", False
            if len(out) >= BATCH:
                yield as_batch(out)
                out = []
        if open_lines:
            out.append((*place, "begin" if part != "end" else "middle", "\n".join(open_lines), header))
        if out:
            yield as_batch(out)

    types = pa.schema([("file", pa.string()), ("block", pa.int64()), ("part", pa.string()), ("record", pa.string()), ("header", pa.bool_())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.types)], schema=types)

    # One row per file block.
    cuts = (lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "inside", "value")
            .mapInArrow(cut, "file string, block long, part string, record string, header boolean"))
    # The parts of a record stand in successive blocks; each "begin" starts another one.
    along = Window.partitionBy("file").orderBy("block", F.col("part") == "begin")
    joined = (cuts.where("part != ''").withColumn("_n", F.sum((F.col("part") == "begin").cast("int")).over(along))
              .groupBy("file", "_n").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"), F.max("header").alias("header"))
              .select(F.array_join(F.col("parts.record"), "\n").alias("record"), "header"))
    found = cuts.where("part = ''").select("record", "header").unionByName(joined)
    return found.select(F.regexp_replace("record", "\r\\z", "").alias("record"), "header").where("record != ''")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             missing=MISSING_TOKENS) -> DataFrame:
    """Read headed CSV at ``path``; missing tokens become null, columns get types.

    Commas and line breaks inside double quotes belong to the cell, and two
    quotes there stand for one.  An empty cell is null, and a quoted empty one
    is empty text, unless ``missing`` lists it.  All files have the same header.
    """
    rows = records(spark, path)
    header = rows.where("header").select("record").first()
    if header is None:
        return spark.createDataFrame([], schema or StructType([]))
    names = next(csv.reader([header[0]]))
    cells = ", ".join(f"_{i} string" for i in range(len(names)))
    # A null value that no cell holds, since a quoted empty cell would equal the usual one, empty text.
    options = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\0null\0"}
    raw = rows.where("NOT header").select(F.from_csv("record", cells, options).alias("_c"))
    text = raw.select(*[F.col(f"_c._{i}").alias(name) for i, name in enumerate(names)])
    if missing:
        text = text.select(*[F.when(F.trim(F.col(f"`{c}`")).isin(*missing), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                             for c in names])
    if schema is None:
        schema = infer_types(text)
    out = []
    for field in schema.fields:
        if field.name not in text.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, StringType):
            out.append(F.col(f"`{field.name}`"))
        else:
            out.append(F.trim(F.col(f"`{field.name}`")).try_cast(field.dataType).alias(field.name))
    return text.select(*out)


def infer_types(text: DataFrame) -> StructType:
    """Long for columns whose non-null cells are all integers, double for all numbers, else string.

    A column of integers too long for a long stays text, so no digit is lost.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        x = F.col(f"`{c}`")
        aggs += [F.count_if(x.isNotNull() & ~x.rlike(_INT)).alias(f"i{i}"),
                 F.count_if(x.isNotNull() & ~x.rlike(_NUM)).alias(f"n{i}"),
                 F.count_if(x.rlike(_INT) & F.trim(x).try_cast("bigint").isNull()).alias(f"long{i}")]
    row = text.agg(*aggs).collect()[0]
    fields = []
    for i, c in enumerate(text.columns):
        dtype = (StringType() if row[f"long{i}"] or row[f"n{i}"] else DoubleType() if row[f"i{i}"] else LongType())
        fields.append(StructField(c, dtype))
    return StructType(fields)
