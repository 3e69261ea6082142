"""Parse JSON, CSV and edge-list lines into typed columns.

Each parser keeps the input columns and adds the parsed fields and ``is_valid``, so callers can
skip, count or quarantine invalid lines. Parsing expressions are wrapped in a single-row generator
to avoid repeated evaluation: Spark inlines an expression into every filter on its result, but never
pushes such a filter through a generator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
CSV_OPTIONS = {"escape": '"'}

# Matches one CSV field: any quoted segments, followed by everything up to the next comma.
CSV_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+'


def parse_json(
    df: DataFrame, fields: Mapping[str, str], column: str = "raw_line"
) -> DataFrame:
    """Parse the top-level keys in ``fields``, which maps each key to ``string`` or a numeric SQL type.

    Input is valid if it is exactly one JSON object; otherwise all its fields are null. A numeric
    field that is not a JSON number becomes null without affecting the rest of the row.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array whose second element is a sentinel (a hash of the input) that must parse
    intact. Numbers are parsed as variants, which accept any value except an object with duplicate
    keys, so input that fails is parsed again with each numeric field extracted separately.
    """
    variant_schema = ", ".join(
        f"`{key}` {'string' if sql_type == 'string' else 'variant'}"
        for key, sql_type in fields.items()
    )
    sentinel = f"CAST(xxhash64(`{column}`) AS STRING)"
    wrapped_json = F.expr(
        f"""concat('{{"pair":[', `{column}`, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    )
    parsed = F.from_json(
        wrapped_json,
        f"pair array<struct<{variant_schema}, _seal string>>, broken string",
        JSON_OPTIONS,
    )
    string_schema = ", ".join(f"`{key}` string" for key in fields)
    reparsed = F.from_json(
        wrapped_json,
        f"pair array<struct<{string_schema}, _seal string>>, broken string",
        JSON_OPTIONS,
    )

    def parse_numeric_fields(record: Column) -> Column:
        for key in (key for key, sql_type in fields.items() if sql_type != "string"):
            record = record.withField(
                f"`{key}`", F.from_json(column, f"`{key}` variant", JSON_OPTIONS)[key]
            )
        return record

    fallback = F.transform(
        F.array(reparsed),
        lambda json: json.withField(
            "pair", F.transform(json["pair"], parse_numeric_fields)
        ),
    )
    is_valid = f"""coalesce(
        _json.broken IS NULL AND size(_json.pair) = 2
        AND get(_json.pair, 0) IS NOT NULL AND get(_json.pair, 1)._seal = {sentinel}, false)"""

    def build_field_expr(key: str, sql_type: str) -> str:
        field = f"IF(is_valid, get(_json.pair, 0).`{key}`, NULL)"
        if sql_type != "string":
            field = f"IF(schema_of_variant({field}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({field} AS {sql_type}))"
        return f"{field} AS `{key}`"

    df = df.withColumn("_json", F.explode(F.array(parsed)))
    if string_schema != variant_schema:
        df = df.withColumn(
            "_json",
            F.explode(
                F.when(F.isnull("_json.broken"), F.array("_json")).otherwise(fallback)
            ),
        )
    validated_df = df.selectExpr("*", f"{is_valid} AS is_valid")
    return validated_df.selectExpr(
        "* EXCEPT (_json)",
        *(build_field_expr(key, sql_type) for key, sql_type in fields.items()),
    )


def parse_csv(lines: DataFrame, fields: Mapping[str, int]) -> DataFrame:
    """Parse ``fields``, which maps each column name to its 1-based position, as untrimmed strings.

    A missing or empty field is null and makes the line invalid. Other fields are ignored. Those after
    the last requested field are stripped before parsing, because Spark's parser fails on too many columns.
    """
    leading_fields = F.regexp_extract(
        "raw_line",
        f"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{0,{max(fields.values()) - 1}}}",
        0,
    )
    schema = ", ".join(
        f"f{position} string" for position in range(1, max(fields.values()) + 1)
    )
    parsed_df = lines.withColumn(
        "_csv", F.explode(F.array(F.from_csv(leading_fields, schema, CSV_OPTIONS)))
    )
    is_valid = " AND ".join(
        f"_csv.f{position} IS NOT NULL" for position in fields.values()
    )
    field_exprs = (f"_csv.f{position} AS `{name}`" for name, position in fields.items())
    return parsed_df.selectExpr(
        "* EXCEPT (_csv)", *field_exprs, f"{is_valid} AS is_valid"
    )


def parse_edges(lines: DataFrame, numeric_ids: bool = True) -> DataFrame:
    """Parse ``u v`` lines, delimited by a single space, into ``src`` and ``dst``. Extra tokens are ignored.

    With ``numeric_ids``, both tokens must be 1 to 18 digits and are cast to bigint, so ``007`` becomes ``7``.
    Otherwise they can be any non-empty strings.
    """
    id_pattern, id_type = (
        ("[0-9]{1,18}", "BIGINT") if numeric_ids else ("[^ ]+", "STRING")
    )
    validated_df = lines.withColumn(
        "is_valid",
        F.regexp_like("raw_line", F.lit(rf"^{id_pattern} {id_pattern}(?: |\z)")),
    )
    return validated_df.selectExpr(
        "*",
        f"try_cast(IF(is_valid, split_part(raw_line, ' ', 1), NULL) AS {id_type}) AS src",
        f"try_cast(IF(is_valid, split_part(raw_line, ' ', 2), NULL) AS {id_type}) AS dst",
    )
