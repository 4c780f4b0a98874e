"""Census portal responses (one row per fetch) turned into census rows.

A response body is one JSON array; it cannot be split, so parallelism comes from
having many responses. Bodies are parsed JVM-side with ``try_parse_json`` and the
array elements exploded in place; nothing is collected to the Spark driver except the
set of field names the objects carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields of a census record, in landing order; any other field lands as text after these.
CENSUS_FIELDS = ("calendar_year", "geographic_name", "population", "fips", "primary_point", "source_note")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class UnreadableResponseError(ValueError):
    """A counted census response has an error status or a body that is not a JSON array of objects."""


def with_readability(payloads: DataFrame) -> DataFrame:
    """Add ``elements`` (the body as an array of objects) and ``readable``."""
    # Wrapped in an array with a second value, a body followed by more text is not one value any more.
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(",0]")), "array<string>", _STRICT)
    whole = F.when((F.size(wrapped) == 2) & wrapped[0].startswith("["), wrapped[0])
    # Parsed element by element, so only single objects have to fit a VARIANT value, not the body.
    elements = F.transform(F.from_json(whole, "array<string>", _STRICT), F.try_parse_json)
    all_objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    readable = (F.col("http_status") < 400) & elements.isNotNull() & F.coalesce(all_objects, F.lit(False))
    return payloads.withColumn("elements", elements).withColumn("readable", readable)


def latest_fetch_per_url(payloads: DataFrame) -> DataFrame:
    """Only the newest fetch of each url counts (ties broken by the larger payload_id)."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return payloads.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def responses_from_files(spark, path: str) -> DataFrame:
    """Downloaded response files (one JSON document per file) in the census response shape.

    Each file is one row, read whole on an executor; payload_id numbers the files and
    url is the file's location.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("value").alias("body"), F.input_file_name().alias("url"))
    return files.select(
        F.monotonically_increasing_id().alias("payload_id"),
        "url",
        F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit("application/json").alias("content_type"),
        "body",
    )


def extra_fields(records: DataFrame) -> list[str]:
    """Names of object fields beyond the known census fields, sorted."""
    keys = (
        records.select(F.explode(F.map_keys(F.col("element").try_cast("map<string,variant>"))).alias("k"))
        .distinct()
        .collect()
    )
    return sorted(r["k"] for r in keys if r["k"] not in CENSUS_FIELDS)


def _whole_number(text: Column) -> Column:
    """The number that ``text`` writes, as in 12, 12.0 or 1.2e1; NULL if it is none or not whole."""
    number = text.try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def _typed(records: DataFrame, extra: list[str], keep: tuple[str, ...]) -> DataFrame:
    e = F.col("element")
    cols = [F.col(k) for k in keep]
    cols += [F.try_variant_get(e, "$.calendar_year", "string").alias("calendar_year")]
    cols += [F.try_variant_get(e, "$.geographic_name", "string").alias("geographic_name")]
    cols += [_whole_number(F.try_variant_get(e, "$.population", "string")).alias("population")]
    cols += [F.try_variant_get(e, f"$.{name}", "string").alias(name) for name in ("fips", "primary_point", "source_note")]
    cols += [F.try_variant_get(e, f"$['{name}']", "string").alias(name) for name in extra]
    return records.select(*cols)


def exploded(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return payloads.select(*keep, F.explode(F.col("elements")).alias("element"))


def census_records(payloads: DataFrame, extra: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed census rows of readable responses (caller filters which responses count)."""
    readable = with_readability(payloads).where("readable")
    records = exploded(readable, keep)
    if extra is None:
        extra = extra_fields(records)
    return _typed(records, extra, keep)


def unreadable_responses(payloads: DataFrame) -> DataFrame:
    """Responses with an error status or a body that is not a JSON array of objects."""
    return with_readability(payloads).where(~F.col("readable")).select("payload_id", "url", "http_status")


# Reference SQL (DuckDB dialect) reading response bodies with DuckDB's JSON functions, used by the tests.
_ELEMENTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN http_status < 400 AND json_valid(body) AND json_type(body) = 'ARRAY'
                 THEN json_extract(body, '$[*]') END AS elements
  FROM census_payloads),
ok AS (
  SELECT * FROM r
  WHERE elements IS NOT NULL
    AND coalesce(list_bool_and(list_transform(elements, lambda e: json_type(e) = 'OBJECT')), true))
"""
_FIELDS_SQL = """
       json_extract_string(e, '$.calendar_year') AS calendar_year,
       json_extract_string(e, '$.geographic_name') AS geographic_name,
       TRY_CAST(json_extract_string(e, '$.population') AS BIGINT) AS population,
       json_extract_string(e, '$.fips') AS fips,
       json_extract_string(e, '$.primary_point') AS primary_point,
       json_extract_string(e, '$.source_note') AS source_note
"""
CENSUS_PAYLOAD_RECORDS_SQL = f"""
{_ELEMENTS_SQL}
SELECT payload_id, {_FIELDS_SQL}
FROM (SELECT payload_id, unnest(elements) AS e FROM ok)
"""
BRONZE_CENSUS_EXTRACT_SQL = f"""
{_ELEMENTS_SQL},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, payload_id DESC) AS rn
                          FROM census_payloads) WHERE rn = 1)
SELECT {_FIELDS_SQL}
FROM (SELECT unnest(elements) AS e FROM ok WHERE payload_id IN (SELECT payload_id FROM latest))
"""
