"""Fill-in-the-middle training texts.

A text is cut at two random places between its units (a run of letters, or any other
character) into prefix, middle and suffix, and the middle moves to the end behind
markers, so that a model which writes from left to right learns to fill gaps.

``regexp_count`` counts the units.  A pattern made for each row, with the possessive
groups ``unit{a}`` and ``unit{b-a}``, then captures the three parts in one match.
Possessive groups never go back, so the time grows with the length of the text alone
and long texts need no deep stack.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Markers and captured parts (1 prefix, 2 middle, 3 suffix) of each form.
LAYOUTS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(row_id: Column, seed: int, count: int) -> list[Column]:
    """Up to eight unsigned 32-bit numbers that depend on the seed and the row's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def rearrange(
    docs: DataFrame, text: str = "text", row_id: str = "doc_id", seed: int = 1, rate: int = 90, suffix_first: int = 20
) -> DataFrame:
    """Add ``n_units``, ``form`` and ``output`` to every text; existing columns of these names are replaced.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of these with
    the suffix in front (form ``spm``, otherwise ``psm``).  The others stay ``plain``, as do
    empty texts and texts that contain a marker, so :func:`restore` gives back every text
    exactly.  A null text is taken as empty, a null id as an empty one; rows with
    equal ids and texts are cut alike.
    """
    first, second, chance, layout = draws(F.col(row_id), seed, 4)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = F.when((whole == "") | marked | (chance % 100 >= rate), "plain").when(layout % 100 < suffix_first, "spm").otherwise("psm")
    counted = docs.withColumns({"n_units": F.regexp_count(whole, F.lit(UNIT)).cast("long"), "form": form})
    places = F.col("n_units") + 1
    start, stop = F.least(first % places, second % places), F.greatest(first % places, second % places)
    group = lambda count: [F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)")]
    pattern = F.concat(F.lit(r"(?s)\A"), *group(start), *group(stop - start), F.lit("(.*)"))
    target = F.when(F.col("form") == "spm", LAYOUTS["spm"]).otherwise(LAYOUTS["psm"])
    return counted.withColumn("output", F.when(F.col("form") == "plain", whole).otherwise(F.regexp_replace(whole, pattern, target)))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text; null for a plain one."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    turned = form == "spm"
    cut = F.struct(
        F.when(turned, F.get(pieces, F.lit(2))).otherwise(F.get(pieces, F.lit(1))).alias("prefix"),
        F.get(pieces, F.lit(3)).alias("middle"),
        F.when(turned, F.get(pieces, F.lit(1))).otherwise(F.get(pieces, F.lit(2))).alias("suffix"),
    )
    return F.when(form != "plain", cut)


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    cut = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(cut.prefix, cut.middle, cut.suffix))
