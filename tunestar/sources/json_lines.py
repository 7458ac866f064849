"""Bulk JSON loads from delivered text lines.

Delivered files arrive as lines of text (one JSON object per line).  Log
files are mapped onto staging columns by an ordered path list (path i fills
column i); catalog files match keys to column names.  Parsing runs on the
executors with Spark's JSON functions: one ``try_parse_json`` per line, then
one ``try_variant_get`` per column, so no row passes through Python.

Line rules:

* blank and white-space-only lines are skipped;
* a byte-order mark opening a file and a carriage return ending a line are
  ignored;
* every other line must be exactly one JSON object without repeated keys;
* keys are case-sensitive, a missing key or JSON null gives NULL, unknown
  keys are ignored, and values are taken by their JSON text (so quoted
  numbers and numbers given for text columns both work);
* values then conform to the declared types (see :mod:`conform`).

A strict load fails on the first bad line and writes nothing; a tolerant
load stages the good records and reports each bad line with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar import specs
from tunestar.functions import conform as cf

LOG_FOLDER = "/log_data/"
SONG_FOLDER = "/song_data/"
BOM = "\ufeff"


def read_lines(spark, folder: str) -> DataFrame:
    """Every line of every file below ``folder``, nested folders included.

    Returns (path, line_no, body) like the landing table.  Large files are read
    by several tasks.  A first pass counts the lines of each part of a file; a
    line's number is the lines in the parts before plus its place in its own.
    """
    path, part = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part")
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = lines.select(path, part, F.monotonically_increasing_id().alias("row"), F.col("value").alias("body"))
    counts = lines.groupBy("path", "part").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select("path", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("row") - F.col("first") + 1
    return lines.join(parts, ["path", "part"]).select("path", number.alias("line_no"), "body")


def clean_body(body: Column, line_no: Column) -> Column:
    """Line text without a file-opening byte-order mark or a trailing CR."""
    no_bom = F.when(line_no == 1, F.regexp_replace(body, "^" + BOM, "")).otherwise(body)
    return F.regexp_replace(no_bom, "\r$", "")


# What stands before a bare number (other characters and whole strings), and the number.
BARE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse(lines: DataFrame) -> DataFrame:
    """Lines with their parsed object ``v``, a ``blank`` flag and a ``reason``.

    Numbers are parsed as text, since parsing would change how they are
    written: ``1.50`` would become ``1.5``.

    ``reason`` is NULL for one well-formed object, else the first of:
    malformed, several objects, repeated key.
    """
    text = clean_body(F.col("body"), F.col("line_no"))
    with_text = lines.withColumn("__text", text)
    v = F.expr("try_parse_json(__text)")
    as_text = F.try_parse_json(F.regexp_replace("__text", BARE_NUMBER, '$1"$2"'))
    keys = F.expr("json_object_keys(__text)")
    one_value = F.coalesce(F.expr("json_array_length(concat('[', __text, ',0]'))") == 2, F.lit(False))
    is_object = F.expr("schema_of_variant(try_parse_json(__text))").startswith("OBJECT")
    reason = (
        F.when(v.isNull() & keys.isNotNull() & (F.size(keys) != F.size(F.array_distinct(keys))), F.lit("repeated key"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~one_value, F.lit("several objects"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed"))
    )
    return with_text.select("*", as_text.alias("v"), reason.alias("reason"), F.col("__text").rlike(r"^\s*$").alias("blank"))


def json_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def extract(parsed: DataFrame, spec: specs.TableSpec, paths: list[str]) -> DataFrame:
    """One text column per staging column, path i filling column i."""
    if len(paths) != len(spec.columns):
        raise ValueError(f"{spec.name}: {len(paths)} paths for {len(spec.columns)} columns")
    cols = [
        F.expr(f"try_variant_get(v, '{p.replace(chr(39), chr(92) + chr(39))}', 'string')").alias(c.name)
        for p, c in zip(paths, spec.columns)
    ]
    return parsed.select("path", "line_no", "body", "blank", "reason", *cols)


def with_reason(records: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Add the first value check each record fails to its line reason."""
    return records.withColumn("reason", F.coalesce(F.col("reason"), cf.first_problem(records.select(*spec.names), spec)))


def mapped_records(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Log lines mapped onto the 18 staging_events columns by ``paths``."""
    log = lines.where(F.col("path").contains(LOG_FOLDER))
    return with_reason(extract(parse(log), specs.STAGING_EVENTS, paths), specs.STAGING_EVENTS).where(~F.col("blank"))


def auto_records(lines: DataFrame) -> DataFrame:
    """Catalog lines with each key filling the column of the same name."""
    songs = lines.where(F.col("path").contains(SONG_FOLDER))
    paths = [json_path(c.name) for c in specs.STAGING_SONGS.columns]
    return with_reason(extract(parse(songs), specs.STAGING_SONGS, paths), specs.STAGING_SONGS).where(~F.col("blank"))


def path_list(jsonpaths: DataFrame) -> list[str]:
    """The ordered path list (one short row per staging column)."""
    rows = jsonpaths.orderBy("ordinal").collect()
    ordinals = [r["ordinal"] for r in rows]
    if ordinals != list(range(1, len(rows) + 1)):
        raise ValueError("path list ordinals must run 1..n without gaps")
    return [r["path"] for r in rows]


def strict(records: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Conformed rows; evaluating them fails on the first bad line."""
    located = F.concat(F.lit("bad line: "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    guarded = records.where(F.when(F.col("reason").isNotNull(), F.raise_error(located)).otherwise(F.lit(True)))
    return cf.conform(guarded.select(*spec.names), spec)


def load_mapped(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Strict log load through the path list (fails on any bad line)."""
    return strict(mapped_records(lines, path_list(jsonpaths)), specs.STAGING_EVENTS)


def load_auto(lines: DataFrame) -> DataFrame:
    """Strict catalog load by key name (fails on any bad line)."""
    return strict(auto_records(lines), specs.STAGING_SONGS)


def line_report(lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """One row per non-blank line: path, line_no, kind, accepted, reason."""
    ev = mapped_records(lines, path_list(jsonpaths)).select("path", "line_no", F.lit("event").alias("kind"), "reason")
    so = auto_records(lines).select("path", "line_no", F.lit("song").alias("kind"), "reason")
    return ev.unionByName(so).select("path", "line_no", "kind", F.col("reason").isNull().alias("accepted"), "reason")
