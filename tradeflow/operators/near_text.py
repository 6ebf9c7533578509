"""Linking texts that are one edit apart, where an edit inserts, deletes or replaces a code point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    right,
    sequence,
    sha2,
    sqrt,
    struct,
    substr,
    unhex,
    xxhash64,
)


def find_one_edit_edges(
    texts: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Links `a`, `b` between the ids of distinct texts that are one edit apart.

    Not every such pair is listed, but enough to connect them all for `connected_components`.

    Two texts are one edit apart exactly if they share a pattern: the same head and tail around one
    optional code point. Each text is linked to the least text of each of its patterns, so no two
    texts are ever compared. A pattern cannot be shared by more texts than there are code points.
    """
    texts = texts.select(col(id_column).alias("a"), col(text_column).alias("text"))
    members = _generate_edit_patterns(_filter_match_candidates(texts))
    links = members.select(
        "a", F.min("a").over(Window.partitionBy("pattern")).alias("b")
    )
    return links.filter(col("a") != col("b"))


def _filter_match_candidates(texts: DataFrame) -> DataFrame:
    """The texts that can have a link at all, which spares long, unique ones their many patterns.

    One edit leaves either the first or the last half of the shorter text intact.
    """
    halves = [
        xxhash64(lit(side), shorter, cut("text", floor(shorter / 2)))
        for shorter in (F.length("text"), F.length("text") - 1)
        for side, cut in enumerate((left, right))
    ]
    by_half = texts.select("a", explode(array(*halves)).alias("half"))
    shared = by_half.groupBy("half").count().filter(col("count") > 1)
    return texts.join(by_half.join(shared, "half", "left_semi"), "a", "left_semi")


def _generate_edit_patterns(texts: DataFrame) -> DataFrame:
    """A digest of each `pattern` of each text.

    A pattern keeps `kept` code points: all of the text, or all but one. Its gap can be at any place.
    Places are taken in blocks of √kept, and what lies outside a block is digested once for the whole
    block, so a long text costs n√n and not n².
    """
    kept, start, end, gap = map(col, ("kept", "start", "end", "gap"))
    length = F.length("text")
    block = floor(sqrt(kept)).cast("int") + 1
    parts = struct(
        _digest(kept, start, left("text", start), right("text", kept - end)).alias(
            "outside"
        ),
        substr("text", start + 1, end - start + length - kept).alias("inside"),
    )
    pattern = _digest(
        col("outside"), gap, left("inside", gap - start), right("inside", end - gap)
    )
    return (
        texts.withColumn(
            "kept", explode(sequence(greatest(length - 1, lit(0)), length))
        )
        .withColumn("start", explode(sequence(lit(0), kept, block)))
        .withColumn("end", least(start + block, kept))
        # A generator keeps the block's digest from being computed again for each place.
        .select("a", kept, start, end, inline(array(parts)))
        .withColumn("gap", explode(sequence(start, least(start + block - 1, kept))))
        .select("a", unhex(pattern).alias("pattern"))
    )


def _digest(*parts: Column) -> Column:
    return sha2(concat_ws(":", *parts), 224)
