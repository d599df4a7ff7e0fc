"""Recurring lines across documents, found with a log-template tree and dropped.

A line's place in the tree has a fixed depth: its token count, then its leading tokens, with
tokens that hold a digit as variables. Within a leaf, every position where most lines agree is
constant and any other is a variable field. Lines that fit their leaf's template beyond the leading
tokens, which they share anyway, are one template; a line that doesn't is compared by its own text,
digits aside. Any run of white space counts as one space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.common import stored

VARIABLE = "<*>"
BLANKS = ["  ", "\t", "\v", "\f", "\r"]
WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"


def even_blanks(text_col: str) -> Column:
    """The text with every run of white space inside a line as one space."""
    text = F.col(text_col)
    uneven = F.lit(False)  # few texts hold such blanks, and only those need the pattern
    for blank in BLANKS:
        uneven = uneven | F.contains(text, F.lit(blank))
    return F.when(uneven, F.regexp_replace(text, r"[ \t\x0B\f\r]+", " ")).otherwise(text)


def recurring(lines: DataFrame, key: str, min_docs: int) -> DataFrame:
    """(key, first_id) of every key that lines of at least `min_docs` documents have."""
    counts = lines.filter(F.col(key).isNotNull()).select(key, "id").distinct().groupBy(key).agg(
        F.count("*").alias("documents"), F.min("id").alias("first_id"))
    return counts.filter(F.col("documents") >= min_docs).drop("documents")


def recurring_lines(docs: DataFrame, id_col: str, text_col: str, min_docs: int, min_tokens: int,
                    leading: int, similar: float, passage_tokens: int) -> DataFrame:
    """(id, line, first_id) for every line that recurs, as a template or as an equal passage."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(even_blanks(text_col), "\n"))
                        .alias("line", "value"))
    lines = lines.withColumn("value", F.trim("value"))
    spaces = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(" "), F.lit("")))
    head = F.regexp_replace(F.substring_index("value", " ", leading), WITH_DIGIT, VARIABLE)
    lines = lines.filter(spaces >= min_tokens - 1).withColumn("leaf", F.xxhash64(spaces, head))

    passage = F.when(spaces >= passage_tokens - 1, F.xxhash64("value"))
    places = stored(lines.select("id", "line", "leaf", passage.alias("passage")), "line-places")
    passages = places.join(stored(recurring(places, "passage", 2), "passages"), "passage")
    busy = stored(recurring(places, "leaf", min_docs).select("leaf"), "busy-leaves")
    lines = stored(lines.join(busy, "leaf", "left_semi").withColumn(
        "value", F.regexp_replace("value", WITH_DIGIT, VARIABLE)), "leaf-lines")

    texts = lines.groupBy("leaf", "value").agg(F.count("*").alias("n"))
    tokens = texts.select("leaf", "n", F.posexplode(F.split("value", " ")).alias("at", "token"))
    votes = tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("n"))
    fields = votes.groupBy("leaf", "at").agg(F.max_by("token", F.struct("n", "token")).alias("token"),
                                             (F.max("n") * 2 > F.sum("n")).alias("constant"))
    field = F.struct("at", F.when(F.col("constant"), F.col("token")).alias("token"))
    templates = stored(fields.groupBy("leaf").agg(F.transform(F.sort_array(F.collect_list(field)),
                       lambda x: x["token"]).alias("fields")), "leaf-templates")

    words = F.split("value", " ")
    same = lambda a, b: F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    rest = lambda tokens: F.slice(tokens, leading + 1, F.size(words))
    fits = same(rest(words), rest(F.col("fields"))) >= similar * (F.size(words) - leading)
    lines = stored(lines.join(templates, "leaf").select("id", "line", F.when(fits, F.col("leaf")).otherwise(
        F.xxhash64("leaf", "value")).alias("template")), "line-templates")
    found = lines.join(stored(recurring(lines, "template", min_docs), "templates"), "template")
    return found.select("id", "line", "first_id").unionByName(passages.select("id", "line", "first_id"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_docs: int = 3, min_tokens: int = 5, leading: int = 3,
                         similar: float = 0.7, passage_tokens: int = 50) -> DataFrame:
    """`docs` with the lines dropped whose template occurs in at least `min_docs` documents.

    Equal lines of `passage_tokens` tokens or more are dropped from two documents on. The document with
    the smallest id keeps them, so no text is lost altogether. Every row stays,
    if need be with an empty text; NULL texts stay NULL. Lines under `min_tokens` tokens are never
    dropped. Adds `dropped_lines`, in place of any column of that name. Rows without an id are
    left as they are. Rows that share an id count as one document: a line number dropped in one of
    them is dropped in all.
    """
    found = recurring_lines(docs, id_col, text_col, min_docs, min_tokens, leading, similar, passage_tokens)
    gone = found.filter(F.col("id") != F.col("first_id")).groupBy(F.col("id").alias("_id")).agg(
        F.collect_set("line").alias("_gone"))
    # As a lambda's variable the lines are cut once, not again for each line that stays.
    kept = F.transform(F.array(F.split(text_col, "\n")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"), lambda i: lines[i]), "\n"))[0]
    edited = docs.drop("dropped_lines").join(gone, F.col(id_col) == F.col("_id"), "left")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(kept)
    count = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))
    return edited.withColumns({text_col: text, "dropped_lines": count}).drop("_id", "_gone")
