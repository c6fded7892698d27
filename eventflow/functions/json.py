"""Reading the text fields of a JSON object payload, kept in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A string with the colon after it if it is a name, a bracket, or a number
_TOKEN = r'''"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*+:?|[{}\[\]]|-?\d[-+.eE\d]*+'''


def _literal_number(text: Column, name: str) -> Column:
    """The literal text of a number that is a field of the outermost object, or null; nested fields don't count."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(None).cast("string").alias("number"))

    def read(state: Column, token: Column) -> Column:
        inside = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        number = F.when(state["named"] & token.rlike(r"^[-\d]"), token).otherwise(state["number"])
        named = (state["depth"] == 1) & token.startswith(f'"{name}"') & token.endswith(":")
        return F.struct((state["depth"] + inside).alias("depth"), named.alias("named"), number.alias("number"))

    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), start, read)["number"]


def _whole_json(text: Column) -> Column:
    """Text that is one JSON value and nothing else, parsed; otherwise null.

    The parser ignores what follows the first value.  Inside brackets and inside an object, such a rest
    breaks the syntax of at least one of the two.
    """
    listed = F.variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(named.isNotNull(), listed)


def with_json_text_fields(df: DataFrame, text: Column, fields: Sequence[str], ok_col: str = "_json_ok") -> DataFrame:
    """Parse ``text`` as one JSON object and add ``fields`` as text columns.

    Adds ``ok_col``, true when the text is valid UTF-8 JSON holding one object
    in which every field is present, not null, and a string, number or
    boolean; unknown fields are ignored.  Numbers and booleans are read as
    their literal JSON text; string values are kept exactly, untrimmed.  The
    parsed value and the per-field kinds are separate columns so that each is
    computed once per row.
    """
    staged = df.withColumn("_json_text", text).withColumn(
        "_json_value", F.when(F.is_valid_utf8("_json_text"), _whole_json(F.col("_json_text")))
    )
    staged = staged.select(
        "*",
        *[
            F.schema_of_variant(F.variant_get("_json_value", f"$.{name}", "variant")).alias(f"_json_kind_{name}")
            for name in fields
        ],
    )
    ok = F.col("_json_value").isNotNull()
    for name in fields:
        kind = F.col(f"_json_kind_{name}")
        scalar = kind.isNotNull() & (kind != "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")
        ok = ok & F.coalesce(scalar, F.lit(False))
    staged = staged.withColumn(ok_col, ok)
    values = []
    for name in fields:
        kind = F.col(f"_json_kind_{name}")
        as_text = F.variant_get("_json_value", f"$.{name}", "string")
        value = F.when(kind.isin("STRING", "BOOLEAN"), as_text).otherwise(
            F.coalesce(_literal_number(F.col("_json_text"), name), as_text)
        )
        values.append(F.when(F.col(ok_col), value).alias(name))
    keep = [c for c in df.columns if c not in fields]
    # The results leave through a one-row generator: a later filter on them
    # (say, "parsed rows only") cannot be pushed below it, so the optimizer
    # does not copy the whole parse into the filter and run it twice per row.
    parsed = F.inline(F.array(F.struct(F.col(ok_col).alias(ok_col), *values)))
    return staged.select(*keep, parsed)
