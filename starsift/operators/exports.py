"""Parse and label JSON Lines exports whose field names differ from file to file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    lit,
    lower,
    map_contains_key,
    map_entries,
    min_by,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from starsift.operators.joins import LookupTable
from starsift.operators.reviews import (
    labelled_columns,
    rejection_reason,
    with_column_evaluated_once,
)
from starsift.sources.review_files import (
    RATING_FIELDS,
    TEXT_FIELD_HINTS,
    TEXT_FIELDS,
    VERIFIED_FIELDS,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `fields`, the top-level entries of `line`; null unless it is exactly one JSON object.

    Values remain JSON text, so nested objects may contain anything, including duplicate keys. Every
    string is prefixed with a marker before parsing to distinguish it from other JSON types.

    Spark's parser ignores whatever follows the first value. The line is therefore wrapped in an
    array, followed by an unmarked sentinel key that is only reached if there is no trailing data.
    """
    marked = regexp_replace("line", _JSON_STRING, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit("["), marked, lit(',{"end":0}]'))
    parsed = from_json(wrapped, "array<map<string, string>>", _STRICT_JSON)
    is_fully_parsed = (size("parsed") == 2) & map_contains_key(get("parsed", 1), "end")
    entries = transform(
        map_entries(get("parsed", 0)),
        lambda entry: entry.withField("key", _extract_string_value(entry["key"])),
    )
    return (
        with_column_evaluated_once(lines, "parsed", parsed)
        .withColumn("fields", when(is_fully_parsed, entries))
        .drop("parsed")
    )


def _extract_string_value(value: Column) -> Column:
    """Strip the marker from a string in `fields`; return null for other JSON types."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def list_fields(lines: DataFrame) -> DataFrame:
    """Return one row per export and field name, with the position of the name's first occurrence.

    Each line is counted under its first field, or under a null field if it has none.
    """
    field_names = parse_lines(lines).select(
        "export_name",
        "line_id",
        col("fields").isNull().alias("malformed"),
        posexplode_outer(array_distinct("fields.key")).alias("place", "field"),
    )
    return field_names.groupBy("export_name", "field").agg(
        struct(F.min("line_id"), min_by("place", "line_id")).alias("first_seen"),
        count_if(coalesce("place", lit(0)) == 0).alias("lines"),
        count_if("malformed").alias("malformed_lines"),
    )


def infer_layouts(fields: DataFrame) -> DataFrame:
    """Infer each export's text, rating and verified-purchase fields from `list_fields` output."""
    field = col("field")

    def match_candidates(candidates: Sequence[str]) -> list[Column]:
        return [when(bool_or(field == name), name) for name in candidates]

    matches_hint = lower(field).rlike("|".join(TEXT_FIELD_HINTS))
    text_field = coalesce(
        *match_candidates(TEXT_FIELDS),
        min_by(field, when(matches_hint, col("first_seen"))),
    )
    rating_field = coalesce(*match_candidates(RATING_FIELDS))
    return fields.groupBy("export_name").agg(
        text_field.alias("text_field"),
        rating_field.alias("rating_field"),
        coalesce(*match_candidates(VERIFIED_FIELDS)).alias("verified_field"),
        (text_field.isNotNull() & rating_field.isNotNull()).alias("usable"),
        F.sum("lines").alias("total_lines"),
        F.sum("malformed_lines").alias("malformed_lines"),
    )


def _field_value(name_col: str) -> Column:
    """Return the last value of the field whose name is in `name_col`, or null if it is absent."""
    entries = F.filter("fields", lambda entry: entry["key"] == col(name_col))
    return try_element_at(entries, lit(-1))["value"]


def label_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add `outcome` to every line, and the text, rating, purchase flag and label to valid lines."""
    layouts = layouts.drop("total_lines", "malformed_lines")
    decoded = parse_lines(
        LookupTable(layouts).join(lines, ["export_name"], ["line_id"])
    ).withColumns(
        {
            "text": _extract_string_value(_field_value("text_field")),
            "rating": _field_value("rating_field").try_cast("double"),
            "verified_purchase": _field_value("verified_field") != "false",
        }
    )
    outcome = (
        when(~col("usable"), "unusable_export")
        .when(col("fields").isNull(), "malformed")
        .otherwise(rejection_reason().otherwise("kept"))
    )
    is_valid = col("outcome") == "kept"
    return decoded.withColumn("outcome", outcome).select(
        "line_id",
        "export_name",
        "outcome",
        *(
            when(is_valid, value).alias(name)
            for name, value in labelled_columns().items()
        ),
        when(~is_valid, col("line")).alias("rejected_line"),
    )
