"""One record per product, whatever way its code and name were typed.

Lines are counted per typed pair before any text is compared, so the work on
texts grows with the spellings and not with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\t\\n\\r\\u00A0]+"


def plain_form(text: Column | str) -> Column:
    """``text`` in upper case, without outer white space and with one space for each inner run; accents stay."""
    return F.upper(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))


def product_catalogue(silver: DataFrame) -> DataFrame:
    """Every product (codes of one plain form) with its usual name, its other names and its lines.

    The usual name is the plain description on most lines; ties go to the longest,
    then the first in code-point order.  An empty description names nothing.
    Lines without a code form one product of their own.
    """
    typed = silver.groupBy("stock_code", "description").agg(F.count("*").alias("lines"))
    named = (typed.groupBy(plain_form("stock_code").alias("product_code"), F.nullif(plain_form("description"), F.lit("")).alias("name"))
             .agg(F.collect_set("stock_code").alias("codes"), F.sum("lines").alias("lines")))
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), -F.length("name"), F.col("name").alias("name"))))
    return (named.groupBy("product_code")
            .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("stock_codes"), usual["name"].alias("name"),
                 F.sort_array(F.collect_set("name")).alias("names"), F.sum("lines").alias("lines"))
            .select("product_code", "stock_codes", "name", F.array_except("names", F.array("name")).alias("other_names"), "lines"))
