"""Helpers to parse JSON strings strictly and append fields without reserializing the document."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    substring_index,
    to_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from chartlake.schemas import STRING, STRING_ARRAY, record

# Spark's JSON reader accepts this non-standard syntax by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches numbers that Spark would reformat when reading them as strings, such as 1.50 or -0.
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_UP_TO_REFORMATTED_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}"|(?!{_REFORMATTED_NUMBER_PATTERN})[\d.eE+-]++)*+)({_REFORMATTED_NUMBER_PATTERN})'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"(?=\s*+:))|("){_STRING_BODY_PATTERN}(")'
)
# Prefixes of a JSON string that starts with a literal or Unicode-escaped opening brace.
_BRACE_IN_QUOTES = ('"{', r'"\u007')


def with_parsed_document(
    df: DataFrame, schema: StructType, body: Column | str = "body"
) -> DataFrame:
    """Parse `body` into a `document` column, which is null unless `body` is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the body
    is wrapped in an array that ends with a sentinel derived from the body's hash. The sentinel is
    the second element only if the body was a single complete value.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',{"_end":"'), sentinel, lit('"}]'))
    parse_expr = from_json(
        wrapped, ArrayType(record(schema, _end=STRING)), STRICT_JSON_OPTIONS
    )
    values = col("_values")
    is_complete = (size(values) == 2) & (get(values, 1)["_end"] == sentinel)
    parsed_df = df.withColumn("_values", with_pushdown_barrier(parse_expr))
    return parsed_df.withColumn("document", when(is_complete, get(values, 0))).drop(
        "_values"
    )


def with_parsed_items(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse like `with_parsed_document`, leaving the `items` elements to be parsed individually.

    `document.items` holds each element as a string. `objects` is the same array with non-object
    elements set to null. `exact_body` is the text that was parsed, in which numbers that Spark
    would reformat are quoted to preserve their original representation.
    """
    body = col("body")
    items = col("document.items")
    quoted_numbers = regexp_replace(body, _UP_TO_REFORMATTED_NUMBER_PATTERN, '$1"$2"')
    quoted_df = df.withColumn("exact_body", with_pushdown_barrier(quoted_numbers))
    parsed_df = with_parsed_document(
        quoted_df, record(schema, items=STRING_ARRAY), "exact_body"
    )
    # String elements lose their quotes, so one containing JSON would be mistaken for an object.
    # Blank out string values before checking each element's type.
    blanked_document = from_json(
        regexp_replace(body, _KEY_OR_STRING_PATTERN, "$1$2$3"),
        record(items=STRING_ARRAY),
    )
    may_have_embedded_json = reduce(or_, map(body.contains, _BRACE_IN_QUOTES))
    type_probes = when(may_have_embedded_json, blanked_document["items"]).otherwise(
        items
    )
    objects = zip_with(
        items, type_probes, lambda item, probe: when(probe.startswith("{"), item)
    )
    return parsed_df.withColumn("objects", objects)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot re-evaluate it per filter."""
    return explode(array(expr))


def append_field(document: Column, name: str, value: Column) -> Column:
    """Append the struct `value` as the last field of a JSON object and return single-line JSON."""
    single_line = replace(replace(document, lit("\n")), lit("\r"))
    separator = when(document.rlike(r"\A\s*\{\s*\}"), "").otherwise(", ")
    without_closing_brace = substring_index(
        concat(btrim(single_line, lit(" \t")), lit("\n")), "}\n", 1
    )
    return concat(
        without_closing_brace, separator, lit(f'"{name}": '), to_json(value), lit("}")
    )


def extract_appended_field(
    document: Column | str, name: str, schema: StructType
) -> Column:
    """Extract the struct added by `append_field` without parsing the rest of the document."""
    return from_json(substring_index(document, f'"{name}": ', -1), schema)


def array_size_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0)).cast("bigint")
