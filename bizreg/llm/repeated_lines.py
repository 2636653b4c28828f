"""Removes passages of lines that stand earlier in the corpus, with built-in functions only.

Every run of three consecutive lines is a window. So is a run of one or two lines
with more than ``LONG_WORDS`` words, and, for writing without spaces, a single line
of at least ``LONG_LINE`` characters. A window that occurs again,
in another document or further down, is a repeat everywhere but at its first
place: the smallest document id, then the highest line. The lines that repeats
cover, overlapping or not, are removed together.

A removed line always has an equal line at an earlier place, so no line
disappears from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
LONG_LINE = 250
LONG_WORDS = 50


def _windows(rows: DataFrame) -> DataFrame:
    """(id, mark, at, span, h, g) per window; ``h`` and ``g`` together identify its text."""
    def window(line, i):
        def run(span, wanted):
            lines = [F.get("lines", i + k) for k in range(span)]
            return F.when((i + span <= F.size("lines")) & wanted, F.struct(
                i.alias("at"), F.lit(span).alias("span"), F.xxhash64(*lines).alias("h"), F.hash(F.lit(span), *lines).alias("g")))

        own = F.get("words", i)
        return F.array(run(WINDOW_LINES, F.lit(True)), run(2, own + F.get("words", i + 1) > LONG_WORDS),
                       run(1, (F.length(line) >= LONG_LINE) | (own > LONG_WORDS)))

    def words(line):
        return F.size(F.array_remove(F.split(line, r"\s+"), ""))

    rows = rows.withColumn("words", F.transform("lines", words))
    return (rows.select("id", "mark", F.explode(F.flatten(F.transform("lines", window))).alias("w"))
            .where("w is not null").select("id", "mark", "w.*"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with all its columns, the text without repeats, ``n_lines`` and ``n_removed``.

    NULL and empty texts stay as they are (0 lines removed). Rows alike in id and
    text count as one place, so none of them loses lines to the other. Clashing
    columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    key = [F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)).alias("id"), F.coalesce(F.xxhash64(text_column), F.lit(0)).alias("mark")]
    windows = _windows(docs.where(F.col(text_column).isNotNull()).select(*key, F.split(text_column, "\n", -1).alias("lines")))
    place = F.struct("id", "mark", "at")
    repeated = (windows.groupBy("h", "g").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select("h", "g", "first"))
    later = windows.join(repeated, ["h", "g"]).where(place != F.col("first"))
    covered = later.groupBy("id", "mark").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("at"), F.col("at") + F.col("span") - 1)))).alias("_covered"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    joined = docs.select(*key, row).join(covered, ["id", "mark"], "left")
    text = F.col("_row").getField(text_column)
    lines = F.split(text, "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_covered"), lambda i: F.get("_lines", i))
    joined = joined.withColumn("_lines", lines)
    return joined.select(
        *[(F.when(F.col("_covered").isNull(), text).otherwise(F.concat_ws("\n", kept)) if c == text_column
           else F.col("_row").getField(c)).alias(c) for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size("_lines")).alias("n_lines"),
        F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")).alias("n_removed"),
    )
