"""Fill-in-middle examples: texts cut at two pseudo-random unit ranks and put into a new order.

Both cuts are looked up in an indexable skip list over the text's units, so any rank is found exactly
in a few steps, however long the text is and whatever its units are.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STRIDE = 16


class SkipList:
    """Indexable skip list over units of given code-point widths.

    The lowest lane links every unit to the next, and each express lane every `STRIDE`-th node of
    the lane below. A link carries how many units and how many code points it passes.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), np.int64), np.asarray(widths, np.int64))]
        while len(self.lanes[-1][0]) > STRIDE:
            units, points = self.lanes[-1]
            nodes = np.arange(0, len(units), STRIDE)
            self.lanes.append((np.add.reduceat(units, nodes), np.add.reduceat(points, nodes)))

    def offset(self, rank: int) -> int:
        """Code points in the first `rank` units."""
        node = passed = 0
        for units, points in reversed(self.lanes):
            node *= STRIDE
            while node < len(units) and units[node] <= rank:
                rank -= units[node]
                passed += points[node]
                node += 1
        return int(passed)


def unit_widths(text: str, unit: str = None) -> np.ndarray:
    """Code points of each unit of a text.

    A unit ends where a match of the pattern `unit` ends, and the last one at the end of the text;
    without a pattern every code point is a unit.
    """
    if unit is None or not text:
        return np.ones(len(text), np.int64)
    ends = [m.end() for m in re.finditer(unit, text) if m.end()] or [len(text)]
    ends[-1] = len(text)
    return np.diff(np.unique(ends), prepend=0)


def _cuts(unit: str):
    @F.pandas_udf("units long, first long, second long")
    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, one, two):
            widths = unit_widths(text, unit)
            units = SkipList(widths)
            rows.append((len(widths), *sorted(units.offset(d % (len(widths) + 1)) for d in draws)))
        return pd.DataFrame(rows, columns=["units", "first", "second"], dtype="int64")

    return cuts


def infill(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = None,
           seed: str = "1", changed_pct: int = 90, suffix_first_pct: int = 20) -> DataFrame:
    """`docs` with fill-in-middle examples of their whole texts.

    Adds `units` (how many the text has), `form`, `prefix_chars`, `middle_chars` and `output`, in
    place of any columns of these names. `form` is `psm` (prefix, suffix, middle), `spm` (suffix
    first) or `plain` for texts left as they are: empty ones, those that hold a marker, and a share of
    the others; their lengths of parts are NULL. Draws depend on the id and `seed` alone, so repeated
    rows give equal examples and a rerun gives the same ones. NULL texts count as empty, and NULL ids
    share the draws of an empty id.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
                    .cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(
        text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (draw[2] % 100 >= changed_pct), "plain").when(
        draw[3] % 100 < suffix_first_pct, "spm").otherwise("psm")
    out = docs.withColumns({"form": form, "_cuts": _cuts(unit)(text, draw[0], draw[1])})

    first, second = F.col("_cuts.first"), F.col("_cuts.second")
    part = lambda start, chars: F.substring(text, (start + 1).cast("int"), chars.cast("int"))
    prefix, middle = part(F.lit(0), first), part(first, second - first)
    suffix = part(second, F.char_length(text))
    output = F.when(F.col("form") == "plain", text).when(
        F.col("form") == "psm",
        F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    changed = F.col("form") != "plain"
    return out.withColumns({
        "units": F.col("_cuts.units"), "prefix_chars": F.when(changed, first),
        "middle_chars": F.when(changed, second - first), "output": output}).drop("_cuts")


def restored(output: Column, form: Column) -> Column:
    """The text an example was made from."""
    head = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    after = lambda marker: F.substring_index(head, marker, -1)
    before = lambda marker: F.substring(F.substring_index(head, marker, 1), 4, 2**31 - 1)
    return (F.when(form == "psm", F.concat(before(SUFFIX), middle, after(SUFFIX)))
            .when(form == "spm", F.concat(after(PREFIX), middle, before(PREFIX)))
            .otherwise(output))
