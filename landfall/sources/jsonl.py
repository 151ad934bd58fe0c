"""JSON Lines feeds: one record per non-blank line.

The landing table has one row per physical line: ``file_name``, ``line_no``,
``received_at`` and the raw ``line``.  Feed order is ``file_name`` then
``line_no``.  :func:`scan_jsonl` parses each non-blank line once with
``from_json`` and keeps:

* the five event fields as text (strings decoded, numbers as their text,
  JSON null and an absent key both null);
* ``present_keys``: which of the five keys the object has, null counting as
  present, in field order;
* ``ts_is_string``: whether ``ts`` was a JSON string;
* the raw ``line``, so writers can carry every other field unchanged.

A non-blank line that is not one JSON object fails the read: the guard is a
filter calling ``raise_error``, which also fires under a bare count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text import is_blank
from landfall.operators.ordering import exclusive_prefix_sum
from landfall.session import stored

# The event fields read from every record, in output order.
EVENT_FIELDS = ("event_id", "user_id", "event", "amount", "ts")
# Columns that locate a line in the feed.
ORDER_COLUMNS = ("file_name", "line_no")
# Lines that one task parses and dedupes, see spread_lines.
TASK_LINES = 250_000

_PARSE_SCHEMA = "event_id STRING, user_id STRING, event STRING, amount STRING, ts STRING"
# Tells a ``ts`` that is a JSON string from other values, but is slow to read.
_TYPED_SCHEMA = _PARSE_SCHEMA.replace("ts STRING", "ts VARIANT")

# Numbers of the event fields.  A quote inside a JSON string is escaped, so an
# unescaped name before a colon is always a key.
_NUMBER_FIELD = r'(?<!\\)"(event_id|user_id|event|amount)"(\s*:\s*)(-?[0-9][-+.0-9eE]*)'
_NUMBER_TIME = r'(?<!\\)"ts"(\s*:\s*)(-?[0-9][-+.0-9eE]*)'


def _spelled(raw: Column) -> Column:
    """The line with numbers of event fields as text, so that parsing keeps their spelling.

    A numeric ``ts`` becomes an object around its text, which tells it from a string.
    """
    fields = F.regexp_replace(raw, _NUMBER_FIELD, '"$1"$2"$3"')
    return F.regexp_replace(fields, _NUMBER_TIME, '"ts"$1{"number":"$2"}')


def held(value: Column) -> Column:
    """``value``, computed once per row.

    Filters and projections above a generator read its result, where above a
    plain projection each would get a copy of the expression.
    """
    return F.explode(F.array(value))


def _needs_typed_parse(raw: Column, record: Column) -> Column:
    """Whether a parsed record may spell a number differently than its line, or its ``ts`` be no string.

    The parser drops last zeros behind the point (``1.50``, but not ``1.0``),
    digits beyond a double's and the sign of ``-0``, and it writes exponents in
    a way of its own.  Only strings, objects and arrays have a colon.
    """
    fields, ts = F.concat_ws(" ", *[record[c] for c in EVENT_FIELDS[:-1]]), record["ts"]
    rewritten = raw.rlike(r"[.eE](?:[0-9]+0|[0-9]{15,}|(?<=[eE])[-+]?[0-9]+)\s*[,}]")
    respelled = (fields.rlike(r"(?:^| )-?[0-9]+\.") & (fields.contains("E") | rewritten)) | raw.contains(":-0") | raw.contains(": -0")
    is_text = ts.contains(":") & ~ts.startswith("{") & ~ts.startswith("[")
    return respelled | ~F.coalesce(is_text, F.lit(True))


def is_one_object(raw: Column) -> Column:
    """Whether the whole line is one JSON object, with nothing after it."""
    alone = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]"))) == 1
    return F.coalesce(alone, F.lit(False)) & F.json_object_keys(raw).isNotNull()


def extra_fields(raw: Column) -> Column:
    """The record's other fields by name, objects and arrays as JSON text."""
    return F.map_filter(F.from_json(raw, "MAP<STRING, STRING>"), lambda key, _: ~key.isin(*EVENT_FIELDS))


def _present_keys(keys: Column, fields: Sequence[str] = EVENT_FIELDS) -> Column:
    # array_intersect keeps the order of its first argument and runs in
    # generated code; a lambda over the array would be interpreted per row.
    return F.array_intersect(F.array(*[F.lit(k) for k in fields]), keys)


def filled_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that hold a record: all but empty ones and those of white space only."""
    return lines.where(~F.coalesce(is_blank(F.col(line_col)), F.lit(False)))


def spread_lines(lines: DataFrame, task_lines: int = TASK_LINES) -> DataFrame:
    """The lines dealt evenly over all cores, about ``task_lines`` or fewer to a task.

    A task otherwise takes a whole row group of a Parquet file, however many
    lines that has, and a dedupe of whole records sorts them all in memory.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // task_lines))
    return lines.repartition(tasks, *ORDER_COLUMNS)


def scan_jsonl(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a landing-lines table into event records.

    Keeps every input column (``file_name``, ``line_no``, ``received_at``,
    ``line``) and adds the event fields, ``present_keys`` and
    ``ts_is_string``.  Blank lines (empty or white space only) are dropped.
    """
    raw = F.col(line_col)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), f"ARRAY<STRUCT<{_PARSE_SCHEMA}>>", strict)
    parsed = filled_lines(lines, line_col).withColumn("_found", held(listed))
    alone = F.coalesce((F.size("_found") == 1) & F.get("_found", F.lit(0)).isNotNull(), F.lit(False))
    guarded = parsed.where(
        F.when(
            ~alone, F.raise_error(F.concat(F.lit("malformed JSON line, not one object: "), F.substring(raw, 1, 200)))
        ).otherwise(F.lit(True))
    )
    first = F.get("_found", F.lit(0))
    # A column of its own, since Spark compiles no step that holds a from_json.
    checked = guarded.withColumn("_first", first).withColumn("_typed", _needs_typed_parse(raw, first))
    typed = F.col("_typed")
    record = checked.withColumn("_j", held(F.when(typed, F.from_json(_spelled(raw), _TYPED_SCHEMA, strict))))
    ts_var = F.col("_j.ts")
    ts_text = F.coalesce(F.try_variant_get(ts_var, "$.number", "string"), F.try_variant_get(ts_var, "$", "string"))
    complete = F.concat(*[F.col(f"_first.{c}") for c in EVENT_FIELDS]).isNotNull()
    return record.withColumns(
        {
            "present_keys": F.when(complete, F.array(*map(F.lit, EVENT_FIELDS))).otherwise(_present_keys(F.json_object_keys(raw))),
            **{c: F.when(typed, F.col(f"_j.{c}")).otherwise(F.col(f"_first.{c}")) for c in EVENT_FIELDS[:-1]},
            "ts": F.when(typed, ts_text).otherwise(F.col("_first.ts")),
            "ts_is_string": F.when(typed, F.coalesce(F.schema_of_variant(ts_var) == "STRING", F.lit(False))).otherwise(F.col("_first.ts").isNotNull()),
        }
    ).drop("_found", "_first", "_typed", "_j")


def number_lines(lines: DataFrame, numbers: str = "line_no") -> DataFrame:
    """``lines`` with their 1-based position in their file.

    ``lines`` has ``file_name``, ``part`` (where its part of the file starts)
    and ``place``, which counts on within a part.  Only one row per part is
    sorted: its number of lines gives the first position of the next one.
    """
    parts = lines.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    ahead = exclusive_prefix_sum(parts, ["file_name", "part"], "lines", "ahead")
    starts = ahead.withColumn("ahead", F.col("ahead") - F.min("ahead").over(Window.partitionBy("file_name"))).drop("lines")
    numbered = lines.join(starts, ["file_name", "part"])
    return numbered.withColumn(numbers, F.col("ahead") + F.col("place") - F.col("first") + 1).drop("part", "place", "first", "ahead")


def read_parts(spark: SparkSession, path: str, blank: bool = True) -> DataFrame:
    """Lines of text files, ready for :func:`number_lines`; ``blank`` ones too.

    Large files are read in parallel parts, and a line that a cut falls in
    belongs to the part where it starts.  The lines are stored once, since a
    second read could cut the files elsewhere.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("line"),
    )
    kept = text if blank else text.where(~is_blank(F.col("line")))
    return stored(kept.withColumn("place", F.monotonically_increasing_id()))


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON Lines files of any size, as :func:`scan_jsonl` gives them.

    ``record_no`` is the 1-based position among the file's non-blank lines.
    """
    return scan_jsonl(number_lines(read_parts(spark, path, blank=False), "record_no"))


def split_lines(files: DataFrame, text_col: str = "value") -> DataFrame:
    """Explode whole-file text into one row per physical line with ``line_no``.

    Lines end in LF; a CR before it stays part of the line, as in the landing
    table.  A final line break does not start another line.
    """
    body = F.col(text_col)
    trimmed = F.when(body.endswith("\n"), F.expr(f"substring({text_col}, 1, length({text_col}) - 1)")).otherwise(body)
    exploded = files.select(
        *[c for c in files.columns if c != text_col],
        F.posexplode(F.when(F.length(body) > 0, F.split(trimmed, "\n"))).alias("_pos", "line"),
    )
    return exploded.withColumn("line_no", (F.col("_pos") + 1).cast("long")).drop("_pos")


# Merged value types that map to a plain Spark type; any other merged type
# (objects, arrays, mixed values) stays a VARIANT.
_SCALAR_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "FLOAT": "double", "BOOLEAN": "boolean", "STRING": "string"}


def inferred_key_types(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per top-level key of the JSON object lines, with its merged type.

    The merge is one grouped aggregate (``schema_of_variant_agg``) over the
    exploded key-value pairs, combined partially before the shuffle.  A key
    holding both text and numbers merges to ``VARIANT``.
    """
    raw = F.col(line_col)
    pairs = lines.where(~F.coalesce(is_blank(raw), F.lit(False))).select(
        F.explode(F.from_json(raw, "MAP<STRING, VARIANT>")).alias("key", "value")
    )
    return pairs.groupBy("key").agg(F.schema_of_variant_agg("value").alias("data_type"))


def scan_jsonl_inferred(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read JSON object lines with column types inferred from the values.

    Like a JSON reader's schema inference: the key-to-type table (one row per
    distinct key, never per record) is brought to the driver to build the
    projection, then every line is parsed once into a VARIANT and each key
    read with its type.  Integers stay BIGINT, decimals become DOUBLE, text
    stays STRING; keys whose values mix kinds, and nested objects or arrays,
    stay VARIANT.  Position columns of the input are kept.
    """
    typed = []
    for row in inferred_key_types(lines, line_col).orderBy("key").collect():
        kind = row["data_type"]
        spark_type = _SCALAR_TYPES.get(kind) or ("double" if kind.startswith("DECIMAL") else None)
        typed.append((row["key"], spark_type))
    raw = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    parsed = lines.where(~F.coalesce(is_blank(raw), F.lit(False))).select(*keep, F.parse_json(raw).alias("_v"))

    def value(key: str, spark_type: str | None) -> Column:
        path = "$['" + key.replace("'", "\\'") + "']"
        if spark_type is None:
            return F.try_variant_get(F.col("_v"), path, "variant")
        return F.try_variant_get(F.col("_v"), path, spark_type)

    return parsed.select(*keep, *[value(k, t).alias(k) for k, t in typed])
