"""Public JSON documents of sales and expenses, as report clients receive them.

Documents are built JVM-side with ``to_json`` over a struct (keys kept when
null); instants are rendered as ISO-8601 UTC text. ``write_json_lines`` writes
one document per line to a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.functions.text import iso_utc


def json_text_value(text: Column) -> Column:
    """Parsed JSON of ``text``, or the text itself as a JSON string when it does not parse."""
    as_string = F.variant_get(F.parse_json(F.to_json(F.struct(text.alias("v")))), "$.v", "variant")
    return F.when(text.isNotNull(), F.coalesce(F.try_parse_json(text), as_string))


def sale_documents(tx: DataFrame) -> DataFrame:
    """Seventeen-key snake_case document per sale; null totals become 0, other nulls stay."""
    doc = F.struct(
        F.col("id").alias("id"),
        F.coalesce(json_text_value(F.col("items")), F.parse_json(F.lit("[]"))).alias("items"),
        F.coalesce(F.col("total"), F.lit(0)).alias("total"),
        F.coalesce(F.col("tax"), F.lit(0)).alias("tax"),
        F.coalesce(F.col("discount"), F.lit(0)).alias("discount"),
        F.col("payment_method"), F.col("customer_name"), F.col("customer_phone"), F.col("cash_received"),
        F.col("change"), F.col("cashier"), iso_utc(F.col("timestamp")).alias("timestamp"),
        F.col("is_edited"), F.col("notes"), F.col("sequence_number"), F.col("table_number"),
        iso_utc(F.col("deleted_at")).alias("deleted_at"),
    )
    return tx.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def expense_documents(ex: DataFrame) -> DataFrame:
    doc = F.struct(
        F.col("id"), F.coalesce(F.col("amount"), F.lit(0)).alias("amount"), F.col("category"), F.col("description"),
        iso_utc(F.col("date")).alias("date"), iso_utc(F.col("created_at")).alias("created_at"),
        iso_utc(F.col("deleted_at")).alias("deleted_at"),
    )
    return ex.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """One JSON object per line under ``path`` (the ``doc`` column as text files)."""
    docs.select("doc").write.mode("overwrite").text(path)
