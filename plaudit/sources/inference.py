"""JSON schema inference over all records of all datasets in a single pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.arrays import bind
from plaudit.functions.json_values import ANY_LENGTH, parse_object, allow_duplicate_keys
from plaudit.storage.workspace import materialize

CORRUPT_RECORD = "_corrupt_record"

# Maps variant type names to those used by Spark's JSON reader. All-null and mixed-type fields
# are read as strings.
_READER_TYPES = {
    r"OBJECT(?=<)": "STRUCT",
    r"DECIMAL\(\d+,\d+\)": "DOUBLE",
    r"(VOID|VARIANT)(?=[,>])": "STRING",
}


def filter_json_objects(lines: DataFrame) -> DataFrame:
    """Return the ``(dataset, line)`` rows whose line is a well-formed JSON object."""
    return lines.select("dataset", "line").filter(
        parse_object(F.col("line")).isNotNull()
    )


def infer_nested_schemas(objects: DataFrame) -> dict[str, str]:
    """Infer each dataset's nested schema as a DDL string that ``from_json`` accepts."""
    schema = F.schema_of_variant_agg(F.try_parse_json("line"))
    for pattern, type_name in _READER_TYPES.items():
        schema = F.regexp_replace(schema, pattern, type_name)
    with allow_duplicate_keys(objects.sparkSession):
        return dict(objects.groupBy("dataset").agg(schema).collect())


def parse_with_inferred_schema(
    df: DataFrame, line: Column, original: Column
) -> DataFrame:
    """Parse each JSON line into a row, using a schema inferred from all lines.

    Lines that are not valid JSON objects get null fields and ``original`` in ``_corrupt_record``.
    """
    lines = df.select(
        F.lit("").alias("dataset"), line.alias("line"), original.alias("original")
    )
    schema = infer_nested_schemas(filter_json_objects(lines)).get("", "STRUCT<>")
    is_object = F.col("is_object")
    return lines.withColumn(
        "is_object", parse_object(F.col("line")).isNotNull()
    ).select(
        F.inline(F.array(F.when(is_object, F.from_json("line", schema, ANY_LENGTH)))),
        F.when(~is_object, F.col("original")).alias(CORRUPT_RECORD),
    )


def infer_field_types(objects: DataFrame) -> DataFrame:
    """Return the type (``kind``) and non-null count (``filled``) per dataset and top-level field.

    ``records`` is the dataset's object count. For duplicate keys, the last value is used.
    """
    with allow_duplicate_keys(objects.sparkSession):
        return materialize(_infer_field_types(objects))


def _extract_fields(line: Column) -> Column:
    """Extract a ``(field, value, text)`` struct for the last occurrence of each top-level key."""
    # The variant distinguishes 3 from "3"; the text distinguishes 4 from 4.0 and huge integers.
    values = F.map_values(F.from_json(line, "map<string,variant>", ANY_LENGTH))
    text_entries = F.map_entries(F.from_json(line, "map<string,string>", ANY_LENGTH))

    def build_field(entry: Column, value: Column) -> Column:
        field = entry["key"].alias("field")
        text = entry["value"].alias("text")
        return F.struct(field, value.alias("value"), text)

    def deduplicate_fields(fields: Column) -> Column:
        names = fields["field"]
        deduped = F.filter(fields, lambda x, i: F.array_position(names, x["field"]) > i)
        return F.when(
            F.size(F.array_distinct(names)) == F.size(names), fields
        ).otherwise(deduped)

    return bind(
        F.reverse(F.zip_with(text_entries, values, build_field)), deduplicate_fields
    )


def _infer_field_types(objects: DataFrame) -> DataFrame:
    # Append a null sentinel field to each object to count all objects, including empty ones.
    fields = F.concat(_extract_fields(F.col("line")), F.array(F.lit(None)))
    values = objects.select("dataset", F.inline(fields))

    variant_type = F.schema_of_variant("value")
    value_type = (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(F.col("text").rlike(r"\A-?\d+\z"), "integer")
        .when(F.col("text").isNotNull(), "double")
    )
    field_stats = (
        values.select("dataset", "field", value_type.alias("kind"))
        .groupBy("dataset", "field", "kind")
        .count()
        .groupBy("dataset", "field")
        .agg(
            F.min("kind").alias("first_kind"),
            F.max("kind").alias("last_kind"),
            F.sum("count").alias("present"),
            F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
                "filled"
            ),
        )
    )
    first = F.col("first_kind")
    last = F.col("last_kind")
    common_type = F.when(
        (first == last) | ((first == "double") & (last == "integer")), first
    )
    record_count = F.max(F.when(F.col("field").isNull(), F.col("present")))
    return field_stats.select(
        "dataset",
        "field",
        common_type.otherwise("string").alias("kind"),
        record_count.over(Window.partitionBy("dataset")).alias("records"),
        "filled",
    ).filter(F.col("field").isNotNull())
