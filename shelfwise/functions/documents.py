"""Strict JSON parsing on top of Spark's variant type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prefix that marks a number temporarily encoded as a string during parsing.
NUMBER_MARKER = "#5e0c1b7a9d42#"
# Spark parses numbers with an exponent or more than 38 digits as doubles.
_INEXACT_NUMBER_HINT_PATTERN = r"[:,\[]\s*+-?(?:[\d.]{38}|[\d.]++[eE])"
_INEXACT_NUMBER_PREFIX_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?[\d.]{1,37}+(?![\d.eE]))*+)'
)
_NUMBER_VALUE_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, object_type: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, which is null for invalid JSON.

    The struct's only field, ``object``, holds the value cast to ``object_type`` (a struct or map
    type), or null if the value is not an object. For duplicate keys, the last value is kept. Spark
    supports this only through a session setting, which `shelfwise.session.configure` enables.

    Spark's parser ignores trailing content after the first value. To detect it, the input is parsed
    as the array ``[input, checksum of input]``, whose second element matches the checksum only if
    the input was exactly one JSON value.
    """
    checksum = f"xxhash64({json_col})"
    wrapped_sql = f"try_parse_json(concat('[', {json_col}, ',', {checksum}, ']'))"
    parsed_sql = f"""if(try_variant_get(_sealed, '$[1]', 'bigint') = {checksum},
                    struct(try_variant_get(_sealed, '$[0]', '{object_type}') AS object), NULL)"""
    return (
        df.selectExpr("*", f"{wrapped_sql} AS _sealed")
        .selectExpr("*", f"{prevent_inlining(parsed_sql)} AS {output_col}")
        .drop("_sealed")
    )


def protect_numbers(json_expr: str) -> str:
    """Return SQL that encodes JSON numbers as marked strings if Spark would round them.

    Valid JSON stays valid, and invalid JSON stays invalid.
    """
    pattern = _INEXACT_NUMBER_PREFIX_PATTERN + _NUMBER_VALUE_PATTERN
    marked = f"""regexp_replace({json_expr}, r'{pattern}', '$1"{NUMBER_MARKER}$2"')"""
    return f"if({json_expr} RLIKE r'{_INEXACT_NUMBER_HINT_PATTERN}', {marked}, {json_expr})"


def restore_numbers(value: str) -> str:
    """Return SQL that restores the numeric literals encoded by `protect_numbers` in ``value``."""
    restored = f"""regexp_replace({value}, '^{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*)"', '$1')"""
    return f"if(contains({value}, '{NUMBER_MARKER}'), {restored}, {value})"


def prevent_inlining(expression: str) -> str:
    """Wrap an expensive SQL expression so Spark does not inline it into downstream filters."""
    return f"explode(array({expression}))"


def extract_string_fields(
    df: DataFrame, json_col: str, keys: Sequence[str]
) -> DataFrame:
    """Extract the given top-level JSON keys as columns. Non-string values become null."""
    object_type = f"struct<{', '.join(f'{key}: variant' for key in keys)}>"
    field_paths = {key: f"_json.object.{key}" for key in keys}
    columns = {
        key: F.expr(f"if(schema_of_variant({path}) = 'STRING', string({path}), NULL)")
        for key, path in field_paths.items()
    }
    return (
        with_parsed_json(df, json_col, "_json", object_type)
        .withColumns(columns)
        .drop("_json")
    )


def explode_json_entries(df: DataFrame, json_col: str) -> DataFrame:
    """Explode ``json_col`` into one row per top-level entry, adding ``key`` and ``json_type``.

    Rows where ``json_col`` is not a JSON object are dropped.
    """
    json_type = F.expr("""
        CASE substring_index(schema_of_variant(_value), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END""")
    return (
        with_parsed_json(df, json_col, "_json", "map<string,variant>")
        .selectExpr("*", "explode(_json.object) AS (key, _value)")
        .withColumn("json_type", json_type)
        .drop("_json", "_value")
    )
