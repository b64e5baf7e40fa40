"""Many name searches at once, through an index of short pieces of the names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulametrics.functions.text import fold, fold_like

#: Characters in a piece; shorter terms use pieces of their own length.
PIECE = 3


def _pieces(text: Column, size: Column | int) -> Column:
    """The different pieces of ``size`` characters of a text; none if it is shorter."""
    size = size if isinstance(size, Column) else F.lit(size)
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))
                  ).otherwise(F.array().cast("array<string>"))


def search_names(terms: DataFrame, people: DataFrame) -> DataFrame:
    """For each ``term``, the people whose number equals it or whose name matches ``%term%``.

    ``people`` has teacher_id, employee_no, full_name and school_id.  ``%`` and ``_`` in
    a term are wildcards; case and accents don't count, white space does.  Returns
    term and the columns of ``people``, one row per match; null terms match nobody.

    Of the pieces that a matching name must contain, the rarest one picks the names
    that are compared with the whole term.  A term of wildcards alone has none and is
    compared with all names, nearly all of which it matches.
    """
    asked = terms.where(F.col("term").isNotNull()).select("term", fold("term").alias("folded")).distinct()
    wanted = asked.select("folded").distinct()
    names = people.select("teacher_id", fold("full_name").alias("name"))
    index = names.select("teacher_id", F.explode(F.array_distinct(F.flatten(F.array(
        *(_pieces(F.col("name"), n) for n in range(1, PIECE + 1)))))).alias("piece"))

    runs = F.transform(F.split("folded", "[%_]"), lambda r: F.struct(F.length(r).alias("length"), r.alias("run")))
    split = wanted.withColumn("run", F.array_max(runs)["run"])
    needed = split.where("run <> ''").select("folded", F.explode(_pieces(F.col("run"), F.least(F.lit(PIECE), F.length("run")))).alias("piece"))
    counts = index.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    rarest = (needed.join(counts, "piece", "left").groupBy("folded")
              .agg(F.min_by("piece", F.struct(F.coalesce("names", F.lit(0)), "piece")).alias("piece")))
    likely = rarest.join(index, "piece").select("folded", "teacher_id").join(names, "teacher_id")
    anything = names.join(split.where("run = ''").select("folded"), F.lit(True))
    pattern = F.concat(F.lit("%"), F.col("folded"), F.lit("%"))
    by_name = likely.unionByName(anything).where(fold_like("name", pattern)).select("folded", "teacher_id")
    by_number = (people.select("teacher_id", fold("employee_no").alias("folded")).join(wanted, "folded").select("folded", "teacher_id"))
    found = by_name.unionByName(by_number).distinct()
    return asked.join(found, "folded").join(people, "teacher_id").select("term", *people.columns)
