"""What the data itself says: types for an unknown export, misspelt categories, and sources of rejected rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsift.functions.text import strip_ws
from cartsift.operators.rules import typed_value
from cartsift.spec import CleanSpec

#: Types in the order in which they are tried.
PROPOSED = ("bool", "int16", "int64", "float64", "date")


def propose_types(export: DataFrame, name: str, skip: Sequence[str] = (), share: float = 0.95) -> DataFrame:
    """For each column of raw text the first type that at least ``share`` of its values fit, else ``object``.

    One pass counts, for every column, the values that each type accepts. Nulls and blanks are no values. A ``date``
    becomes ``datetime64[ns]`` unless most of its values carry no time of day.
    """
    columns = [c for c in export.columns if c not in skip]
    texts = export.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in columns))
    cells = texts.unpivot([], [F.col(f"`{c}`") for c in columns], "column_name", "text").withColumn("text", strip_ws("text"))
    spec = CleanSpec(columns=tuple((t, t) for t in PROPOSED))
    whole = typed_value(F.col("text"), "int64", spec)  # parsed once for both integer types
    accepted = {t: typed_value(F.col("text"), t, spec).isNotNull() for t in PROPOSED}
    accepted |= {"int16": F.coalesce(F.col("whole").between(-(2**15), 2**15 - 1), F.lit(False)), "int64": F.col("whole").isNotNull()}
    fits = F.struct(*(accepted[t].alias(t) for t in PROPOSED))
    judged = cells.withColumn("value", F.col("text") != "").withColumn("whole", whole).withColumn("fits", F.when(F.col("value"), fits))
    is_day = F.col("fits.date") & ~F.contains("text", F.lit(":"))
    counts = judged.groupBy("column_name").agg(
        F.count_if("value").alias("values_checked"), F.count_if(is_day).alias("days"), *(F.count_if(F.col(f"fits.{t}")).alias(t) for t in PROPOSED)
    )
    chosen = F.coalesce(*(F.when(F.col(t) / F.nullif(F.col("values_checked"), F.lit(0)) >= share, F.lit(t)) for t in PROPOSED), F.lit("object"))
    fitting = F.coalesce(*(F.when(F.col("type") == t, F.col(t)) for t in PROPOSED), F.col("values_checked"))
    proposed = F.when((F.col("type") == "date") & (2 * F.col("days") <= F.col("date")), "datetime64[ns]").otherwise(F.col("type"))
    return counts.withColumn("type", chosen).select(
        F.lit(name).alias("source_table"), "column_name", proposed.alias("proposed_type"), "values_checked", (F.col("values_checked") - fitting).alias("mismatches")
    )


def misspelt_values(rows: DataFrame, columns: Sequence[str], least: int = 5, times: int = 20) -> DataFrame:
    """Rare values that one or two changed characters turn into a value of the same column with ``times`` as many rows.

    A value of ``least`` characters or more is compared only with values that share a piece with it: cut in three, a
    value keeps at least one piece through two changes, moved by two places at most. So each distinct value looks up a
    fixed number of pieces, and no two values meet without reason. Nulls and blanks are no values.
    """
    values = rows.unpivot([], list(columns), "column_name", "value").where("value != ''").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    size = F.length("value")

    def piece(length: Column, moved: Column) -> list[Column]:
        start = F.floor(F.col("nth") * length / 3).cast("int")
        return [length.alias("size"), F.col("nth"), F.substring("value", start + 1 + moved, F.floor((F.col("nth") + 1) * length / 3).cast("int") - start).alias("piece"), (start + moved).alias("start")]

    nth = F.explode(F.sequence(F.lit(0), F.lit(2))).alias("nth")
    common = values.select("*", nth).select("column_name", F.col("value").alias("suggestion"), F.col("rows").alias("suggestion_rows"), *piece(size, F.lit(0))).drop("start")
    rare = values.where(size >= least).select("*", nth, F.explode(F.sequence(size - 2, size + 2)).alias("other"))
    rare = rare.select("*", F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("moved")).select("column_name", "value", "rows", *piece(F.col("other"), F.col("moved")))
    met = rare.where("start >= 0").join(common, ["column_name", "size", "nth", "piece"]).where(F.col("suggestion_rows") >= times * F.col("rows"))
    pairs = met.select("column_name", "value", "suggestion", "rows", "suggestion_rows").distinct()
    near = pairs.withColumn("distance", F.levenshtein("value", "suggestion")).where("distance BETWEEN 1 AND 2")
    best = Window.partitionBy("column_name", "value").orderBy("distance", F.desc("suggestion_rows"), "suggestion")
    first = near.withColumn("_place", F.row_number().over(best)).where("_place = 1")
    return first.select("column_name", "value", "suggestion", "distance", "rows", "suggestion_rows")


def reject_drivers(rows: DataFrame, attributes: Sequence[str], rejected: str, share: float = 0.01) -> DataFrame:
    """Every combination of attribute values that at least ``share`` of all rows hold, with its rejected rows and lift.

    A frequent combination only has frequent values, of which each attribute has 1 / ``share`` at most. All others are
    blanked first, so the combinations are counted on a small table however many values there are. ``lift`` relates the
    rate of rejects to that of all rows. Nulls and blanks are no values. ``rows`` is read twice: one pass counts all rows
    and the values of every attribute, the other the combinations.
    """
    everything = F.struct(F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("string").alias("value"))
    held = F.array(everything, *(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes))
    counts = rows.select(rejected, F.inline(held)).where("attribute IS NULL OR value != ''").groupBy("attribute", "value").agg(F.count("*").alias("n"), F.count_if(rejected).alias("bad"))
    most = counts.orderBy(F.desc("n")).limit(1 + math.ceil(len(attributes) / share)).collect()  # no other value can be frequent
    total, rejects = next(((r["n"], r["bad"]) for r in most if r["attribute"] is None), (0, 0))
    frequent = {a: [r["value"] for r in most if r["attribute"] == a and r["n"] / total >= share] for a in attributes}
    known = rows.select(rejected, *(F.when(F.col(a).isin(frequent[a]), F.col(a)).alias(a) for a in attributes))
    small = known.groupBy(*attributes).agg(F.count("*").alias("_n"), F.count_if(rejected).alias("_bad"))
    combined = small.cube(*attributes).agg(F.sum("_n").alias("rows"), F.sum("_bad").alias("rejects"), *(F.grouping(a).alias(f"_any_{a}") for a in attributes))
    for a in attributes:
        combined = combined.where((F.col(f"_any_{a}") == 1) | F.col(a).isNotNull())
    combined = combined.where(F.coalesce(*attributes).isNotNull() & (F.col("rows") / total >= share))
    rate = F.col("rejects") / F.col("rows")
    lift = rate / F.lit(rejects / total) if rejects else F.lit(None).cast("double")
    return combined.select(*attributes, "rows", "rejects", rate.alias("reject_rate"), lift.alias("lift"))
