"""Read and parse raw JSON Lines files.

Files are read as text and parsed line by line against an explicit schema. Spark's JSON reader is
unsuitable because it drops blank lines, explodes top-level arrays and ignores anything after the
first value, so the valid, malformed and blank line counts would not reconcile with the input.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch import settings
from ebbwatch.functions.events import parse_user_id
from ebbwatch.schema import EVENT_COLUMNS
from ebbwatch.sources.tables import create_small_df

# Maps column names to the collectors' JSON keys, where the two differ.
JSON_KEYS = {"session_id": "sessionId", "user_agent": "userAgent", "user_id": "userId"}

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

# Tokenizes JSON into strings, structural characters and the text between them.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}:,]|[^"\[\]{}:,]++'
# Matches the start of a non-string value that the parser may have reformatted.
_REFORMATTED_VALUE_PATTERN = r'\A(?:[\[{]|-?\d+\.\d|0\z|"-?Infinity"\z)'

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read each line of a file, directory tree or glob pattern as `file_name` and `line_text`.

    Part files in a `file_name=<name>` partition directory are treated as one file with that name.
    """
    return _with_file_name(spark.read.options(**_TEXT_OPTIONS).text(source))


def stream_lines(spark: SparkSession, source: str) -> DataFrame:
    """Stream lines from files as they land in a directory, in the same format as `read_lines`."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.max_batch_bytes(spark)
    )
    return _with_file_name(reader.options(**_TEXT_OPTIONS).text(source))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    def unescape(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    path = F.col("_metadata.file_path")
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    # The directory name is escaped twice: as a partition value and again as part of a URI.
    partition_value = unescape(unescape(F.substring_index(parent, "=", -1)))
    base_name = unescape(F.substring_index(path, "/", -1))
    file_name = F.when(parent.startswith("file_name="), partition_value).otherwise(
        base_name
    )
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def is_blank() -> Column:
    """Return whether the line is empty or contains only whitespace."""
    return ~F.col("line_text").rlike(r"\S")


def _parse_objects(
    lines_df: DataFrame, object_type: str, json_col: Column | str = "line_text"
) -> DataFrame:
    """Add `record`: the line parsed as `object_type`, or null unless it is exactly one such object.

    `from_json` stops after the first value. To force it to consume the whole line, the line is
    wrapped in an array between two sentinels containing its hash. Only a single complete object
    leaves them in the first and third positions. A line that closes the array and opens another
    loses the first sentinel.
    """
    sentinel = F.xxhash64("line_text").cast("string")
    prefix = F.concat(F.lit('{"items":[{"seal":"'), sentinel, F.lit('"},'))
    envelope = F.concat(prefix, json_col, F.lit(',{"seal":"'), sentinel, F.lit('"}]}'))
    parsed = F.from_json(
        envelope, f"items array<{object_type}>, fault string", _STRICT_JSON
    )
    items = F.col("parsed.items")
    first, last = (F.get(items, index)["seal"] for index in (0, 2))
    has_valid_sentinels = (F.size(items) == 3) & (first == sentinel) & (last == first)
    record = F.when(
        F.col("parsed.fault").isNull() & has_valid_sentinels, F.get(items, 1)
    )
    # The explode calls prevent Catalyst from inlining these expressions at every reference.
    return (
        lines_df.withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("record", F.explode(F.array(record)))
        .drop("parsed")
    )


def parse_keys(lines_df: DataFrame) -> DataFrame:
    """Add `keys`: the line's top-level keys in order, or null unless it is one JSON object."""
    parsed_df = _parse_objects(lines_df, "struct<seal: string>")
    return parsed_df.withColumn("keys", _keys()).drop("record")


def parse_value_types(lines_df: DataFrame) -> DataFrame:
    """Add `keys` and `kinds`, the inferred Spark type of each value (null for null values)."""
    # "12" and 12 are identical once parsed as strings. Inserting a space after every quote marks
    # string values with a leading space and is harmless elsewhere in the line.
    padded_json = F.replace("line_text", F.lit('"'), F.lit('" '))

    def infer_type(value: Column) -> Column:
        return (
            F.when(value.startswith(" "), "string")
            .when(value.startswith("{"), "struct")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
            .when(value.isNotNull(), "double")
        )

    parsed_df = _parse_objects(lines_df, "map<string, string>", padded_json)
    value_types = F.transform(F.map_values("record"), infer_type)
    return parsed_df.withColumns({"keys": _keys(), "kinds": value_types}).drop("record")


def add_layout(lines_df: DataFrame) -> DataFrame:
    """Add `layout`: `keys` and `kinds` as a JSON string, which is cheaper to store and group by."""
    layout = F.to_json(F.struct("keys", "kinds"))
    return (
        parse_value_types(lines_df).withColumn("layout", layout).drop("keys", "kinds")
    )


def unpack_layout(df: DataFrame) -> DataFrame:
    """Replace `layout` with its deserialized `keys` and `kinds` columns."""
    layout = F.from_json("layout", "keys array<string>, kinds array<string>")
    return df.withColumns({"keys": layout["keys"], "kinds": layout["kinds"]}).drop(
        "layout"
    )


def _keys() -> Column:
    return F.when(F.col("record").isNotNull(), F.json_object_keys("line_text"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace `line_text` with its parse status (`kind`), the twelve event columns and `bad_line`.

    A line is `good` if it is a single JSON object whose numeric fields match the schema, `skipped`
    if it is blank, and `bad` otherwise. Missing keys become null and extra keys are ignored. A
    non-string value in a string field keeps its raw JSON text. `bad_line` holds the original text
    of bad lines and is null for all others.
    """
    keys = {name: JSON_KEYS.get(name, name) for name in EVENT_COLUMNS}
    fields_ddl = ", ".join(
        f"{keys[name]}: {dtype}" for name, dtype in EVENT_COLUMNS.items()
    )
    record = F.col("record")
    values = {name: record[key] for name, key in keys.items()}
    string_cols = [name for name, dtype in EVENT_COLUMNS.items() if dtype == "string"]

    # The parser round-trips numbers through a double. Tokenize only the few lines this may affect.
    needs_raw = F.greatest(
        *(values[c].rlike(_REFORMATTED_VALUE_PATTERN) for c in string_cols)
    )
    values |= {
        c: F.coalesce(_raw_non_string_value(keys[c]), values[c]) for c in string_cols
    }
    status = F.when(record.isNotNull(), GOOD).when(is_blank(), SKIPPED).otherwise(BAD)
    return (
        _parse_objects(lines_df, f"struct<{fields_ddl}, seal: string>")
        .withColumn("members", F.explode(F.array(F.when(needs_raw, _raw_members()))))
        .select(
            *(name for name in lines_df.columns if name != "line_text"),
            status.alias("kind"),
            *(value.alias(name) for name, value in values.items()),
            F.when(status == BAD, F.col("line_text")).alias("bad_line"),
        )
    )


def _raw_members() -> Column:
    """Extract the `key` and raw `value` of each top-level member of the line's JSON object."""

    def track_delimiters(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + token.isin("{", "[").cast("int")
        is_delimiter = (depth == 1) & token.isin("{", ":", ",", "}")
        positions = acc["cuts"]
        positions = F.when(
            is_delimiter, F.array_append(positions, acc["at"])
        ).otherwise(positions)
        depth -= token.isin("}", "]").cast("int")
        return F.struct(
            (acc["at"] + 1).alias("at"), depth.alias("depth"), positions.alias("cuts")
        )

    def extract_members(tokens: Column) -> Column:
        def get_segment(positions: Column, i: Column) -> Column:
            segment = F.slice(
                tokens, positions[i] + 1, positions[i + 1] - positions[i] - 1
            )
            return F.btrim(F.array_join(segment, ""), F.lit(" \t\r"))

        def build_key_value_pairs(acc: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.size(acc["cuts"]) - 3, F.lit(2)),
                lambda i: F.struct(
                    F.get_json_object(get_segment(acc["cuts"], i), "$").alias("key"),
                    get_segment(acc["cuts"], i + 1).alias("value"),
                ),
            )

        initial_state = F.expr(
            "struct(1 AS at, 0 AS depth, CAST(array() AS array<int>) AS cuts)"
        )
        return F.aggregate(
            tokens, initial_state, track_delimiters, build_key_value_pairs
        )

    # Pass the tokens as a lambda argument so they are computed once, not at every reference.
    line_tokens = F.regexp_extract_all("line_text", F.lit(_JSON_TOKEN), 0)
    return F.transform(F.array(line_tokens), extract_members)[0]


def _raw_non_string_value(key: str) -> Column:
    """Return the last raw value for `key` in `members`, or null if it is a JSON string or null."""
    raw_value = F.expr(
        f"try_element_at(filter(members, member -> member.key = '{key}'), -1).value"
    )
    return F.when(~raw_value.startswith('"') & (raw_value != "null"), raw_value)


def parse_events(df: DataFrame) -> DataFrame:
    """Apply `parse_lines` to non-blank lines, drop `kind` and convert `user_id` to an integer."""
    return (
        parse_lines(df.filter(~is_blank()))
        .drop("kind")
        .withColumn("user_id", parse_user_id())
    )


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the twelve event columns from every valid line at `source`."""
    parsed_df = parse_events(read_lines(spark, source))
    return parsed_df.filter(F.col("bad_line").isNull()).select(*EVENT_COLUMNS)


def first_valid_line(text_df: DataFrame) -> DataFrame:
    """Return `file_name` and `line` of the first valid line, scanning input files in path order."""
    spark, rows = text_df.sparkSession, []
    for path in sorted(text_df.inputFiles()):
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path))
        df = read_lines(spark, escaped_path).withColumn("line", F.col("line_text"))
        rows = (
            parse_lines(df)
            .filter(F.col("kind") == GOOD)
            .select("file_name", "line")
            .take(1)
        )
        if rows:
            break
    return create_small_df(spark, rows, "file_name string, line string")
