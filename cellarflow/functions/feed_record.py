"""Validation and typing of JSON sale records, evaluated JVM-side with VARIANT functions.

A record is valid when it is a JSON object whose ``invoice_and_item_number`` is
non-empty text and whose ``date`` is ``YYYY-MM-DD`` text of a real date; county,
store name and category name are text or null; the four measures are numbers or
numeric text (plain decimal, finite), and bottles sold is whole. Absent fields are
NULL and extra fields are ignored; of a repeated field the last one counts. Invalid records get the first reason that applies, in the order of
:data:`REASONS`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantine reasons, in the order they are tested.
REASONS = ("empty", "not_json", "missing_key", "bad_date", "bad_value")

TEXT_FIELDS = ("county", "store_name", "category_name")
MEASURE_FIELDS = ("volume_sold_liters", "volume_sold_gallons", "sale_dollars")
WHOLE_FIELDS = ("bottles_sold",)

# Columns of a typed sale line, in table order.
SALE_FIELDS = (
    "invoice_and_item_number",
    "date",
    "county",
    "store_name",
    "category_name",
    "volume_sold_liters",
    "volume_sold_gallons",
    "sale_dollars",
    "bottles_sold",
)

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# White space of any script, and the four ASCII separator characters.
_BLANK = r"^(?U)[\s\x1c-\x1f]*$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_ALL_FIELDS = ("invoice_and_item_number", "date", *TEXT_FIELDS, *MEASURE_FIELDS, *WHOLE_FIELDS)


def _v(name: str) -> Column:
    return F.col(f"__v_{name}")


def _k(name: str) -> Column:
    """Variant type name of a field: NULL when absent, 'VOID' for JSON null."""
    return F.col(f"__k_{name}")


def _text(name: str) -> Column:
    return F.try_variant_get(_v(name), "$", "string")


def _number(name: str) -> Column:
    """Number or numeric text as a double, also an infinite one; NULL when absent, JSON null or not numeric."""
    kind = _k(name)
    value = F.when(kind.rlike(_NUMERIC_TYPE), F.try_variant_get(_v(name), "$", "double")).when(
        (kind == "STRING") & _text(name).rlike(_DECIMAL_TEXT), _text(name).try_cast("double")
    )
    return value


def _n(name: str) -> Column:
    """The numeric value of a measure field, staged by :func:`with_parsed_record`."""
    return F.col(f"__n_{name}")


def _absent(name: str) -> Column:
    return _k(name).isNull() | (_k(name) == "VOID")


def with_parsed_record(feed: DataFrame, record_col: str = "record") -> DataFrame:
    """Add a ``parsed`` struct: ``reason`` (NULL when valid) and the nine typed sale fields.

    The record is parsed once into a VARIANT, each field is extracted once, and
    the checks and typed values are plain column expressions over those. The session
    is set to accept repeated fields in JSON objects.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    record = F.col(record_col)
    # The parser ignores text after a value, so the record is read as the first of two array
    # items; the second, its length, is found there only if the record is one whole value.
    length = F.length(record)
    staged = feed.withColumn("__pair", F.try_parse_json(F.concat(F.lit("["), record, F.lit(","), length.cast("string"), F.lit("]"))))
    whole = F.try_variant_get("__pair", "$[1]", "int") == length
    staged = staged.withColumn("__v", F.when(whole, F.variant_get("__pair", "$[0]", "variant")))
    staged = staged.withColumns({f"__v_{f}": F.variant_get(F.col("__v"), f"$.{f}", "variant") for f in _ALL_FIELDS})
    staged = staged.withColumns(
        {"__k": F.schema_of_variant(F.col("__v")), **{f"__k_{f}": F.schema_of_variant(_v(f)) for f in _ALL_FIELDS}}
    )
    numbers = {f"__n_{f}": _number(f) for f in (*MEASURE_FIELDS, *WHOLE_FIELDS)}
    finite = {n: F.when(F.abs(n) < float("inf"), F.col(n)) for n in numbers}
    staged = staged.withColumns(
        {
            "__key": _text("invoice_and_item_number"),
            "__date": F.when(
                (_k("date") == "STRING") & _text("date").rlike(_DATE_TEXT), F.try_to_date(_text("date"), "yyyy-MM-dd")
            ),
            **numbers,
        }
    ).withColumns(finite)
    values_ok = F.lit(True)
    for f in TEXT_FIELDS:
        values_ok = values_ok & (_absent(f) | (_k(f) == "STRING"))
    for f in MEASURE_FIELDS:
        values_ok = values_ok & (_absent(f) | _n(f).isNotNull())
    for f in WHOLE_FIELDS:
        values_ok = values_ok & (_absent(f) | (_n(f).isNotNull() & (_n(f) == F.floor(_n(f)))))
    key_kind = _k("invoice_and_item_number")
    reason = (
        F.when(F.coalesce(record, F.lit("")).rlike(_BLANK), F.lit("empty"))
        .when(F.col("__v").isNull() | ~F.col("__k").startswith("OBJECT"), F.lit("not_json"))
        .when(key_kind.isNull() | (key_kind != "STRING") | (F.length("__key") == 0), F.lit("missing_key"))
        .when(F.col("__date").isNull(), F.lit("bad_date"))
        .when(~values_ok, F.lit("bad_value"))
    )
    parsed = F.struct(
        reason.alias("reason"),
        F.col("__key").alias("invoice_and_item_number"),
        F.col("__date").alias("date"),
        *[_text(f).alias(f) for f in TEXT_FIELDS],
        *[_n(f).alias(f) for f in MEASURE_FIELDS],
        *[_n(f).try_cast("bigint").alias(f) for f in WHOLE_FIELDS],
    )
    helper = [c for c in staged.columns if c.startswith("__")]
    return staged.withColumn("parsed", parsed).drop(*helper)
