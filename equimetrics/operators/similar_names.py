"""Names within a few typing slips of known ones, found through shared pieces instead of all pairs.

A known name is cut into one piece more than slips are allowed.  Each slip can spoil one piece, so a
misspelled name still has at least one of them, moved by at most as many characters as there are slips.
Equal pieces make the candidates of an ordinary equi-join; the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _piece(text: str, size: str, part: int, parts: int, shift: int = 0) -> str:
    """SQL for the piece ``part`` of a known name of ``size`` characters, sought in ``text`` moved by ``shift``."""
    start, end = f"int({part} * ({size}) div {parts})", f"int({part + 1} * ({size}) div {parts})"
    inside = f"{size} >= 0 AND {start} + {shift} >= 0 AND {end} + {shift} <= char_length({text})"
    return f"IF({inside}, struct({size} AS size, {part} AS part, substring({text}, {start} + {shift} + 1, {end} - {start}) AS piece), NULL)"


def nearest_names(names: DataFrame, known: DataFrame, slips: int = 2) -> DataFrame:
    """(name, region, distance) for the regions whose known names are nearest to each name.

    ``names`` has distinct names in ``name``; ``known`` has every spelling of a region in ``spelling`` and
    the region it stands for in ``region``.  The distance is the fewest characters to insert, delete or
    replace.  Equally near regions each get a row; names with none within ``slips`` get none.
    """
    parts = slips + 1
    index = known.selectExpr("spelling", "region", f"inline(array({', '.join(_piece('spelling', 'char_length(spelling)', i, parts) for i in range(parts))}))")
    moved = range(-slips, slips + 1)
    sought = [_piece("name", f"char_length(name) + {longer}", i, parts, shift) for longer in moved for i in range(parts) for shift in moved]
    wanted = names.selectExpr("name", f"inline(array_distinct(filter(array({', '.join(sought)}), p -> p IS NOT NULL)))")
    near = F.levenshtein("name", "spelling", slips)
    same = (wanted["size"] == index["size"]) & (wanted["part"] == index["part"]) & (wanted["piece"] == index["piece"])
    pairs = wanted.join(index, same & (near >= 0)).groupBy("name", "region").agg(F.min(near).alias("distance"))
    nearest = F.min("distance").over(Window.partitionBy("name"))
    return pairs.withColumn("nearest", nearest).where("distance = nearest").drop("nearest")
