"""Removal of passages that repeat across documents, by windows of three lines.

Every three consecutive lines of a document make a window. Windows that occur
more than once anywhere are found by hash; all occurrences but the first (by id,
then position) are removed, as the union of the lines they cover. A removed line
always survives in an earlier place: each occurrence removed points to an earlier
one, and the earliest is kept.

A line begins at a line feed. Long ones are wrapped: a further line begins after
every clause of 20 characters or more, and in long clauses or rows of short ones
after words that end in certain letters, 20 characters or more from any other
begin. Only the text close by decides, so a passage of 50 words has its own lines
in the middle of any paragraph, whatever its punctuation. Only its first and last
line stay there when they run on into other text.

Documents of fewer than three lines have no window and stay as they are; so do NULL
texts. A document may lose all its lines and then has an empty text. Rows with the
same id and the same text count as one document and are treated alike. All work is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmarts.llm.common import HOT_KEYS, read_table
from playmarts.sources.store import materialized

WINDOW_LINES = 3
#: A share of the windows that tells the very common ones.
TRIED_SHARE = 0.02
CLAUSE_ENDS = ",.;:!?"
#: Letters that end about every fifth word: Latin, Cyrillic, Greek, Hebrew, Arabic, Devanagari and Hangul.
WORD_ENDS = r"eE0\u0430\u0435\u03B1\u03B9\u05D4\u0629\u0646\u0947\uB294\uC744\uC5D0"
#: Any of these and many others: a test of one character that spares most words the long ones.
PERHAPS_END = rf"(?<=[{CLAUSE_ENDS}eE0\u0100-\uFFFF])"
#: The end of a clause long enough, and the place behind the space after it.
CLAUSE_END = rf"(?<=[{CLAUSE_ENDS}])(?<=[^{CLAUSE_ENDS}\n]{{20}}.)"
AFTER_CLAUSE = rf"(?<=[{CLAUSE_ENDS}] )(?<=[^{CLAUSE_ENDS}\n]{{20}}. )"
#: A chosen word's end, with no line feed, clause end or other such word in the 20 characters before it, nor a line's begin in those after.
WORD_BREAK = (rf"(?<=[{WORD_ENDS}])(?<! (?<=[{CLAUSE_ENDS}eE0\u0100-\uFFFF] )(?:(?<=[{WORD_ENDS}] )|{AFTER_CLAUSE}).{{0,19}})"
              rf"(?<=[^\n]{{20}})(?= [^\n]{{20}})(?! .{{0,19}} {AFTER_CLAUSE})")
#: From a line feed or a space up to the next line feed, or the next space after a long clause or a chosen word.
LINE = rf"[\n ](?:[^\n ]++|(?!{PERHAPS_END}(?:{CLAUSE_END}|{WORD_BREAK})) )*+"


def lines_of(text: Column) -> Column:
    """The lines of a text, each with the line feed or space before it; the first gets a line feed."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(LINE), F.lit(0))


def line_hashes(text: Column) -> Column:
    """Two hashes of each line, 96 bits together, without what stands before the line."""
    def both(line: Column) -> Column:
        words = F.substring(line, 2, 2**31 - 1)
        return F.struct(F.xxhash64(words).alias("h"), F.hash(words).alias("g"))

    return F.transform(lines_of(text), both)


def window_hashes(lines: Column) -> Column:
    """The 96-bit hashes of all windows of an array of hashed lines, in order."""
    last = F.size(lines) - WINDOW_LINES

    def window(i: Column) -> Column:
        parts = [F.get(lines, i + k) for k in range(WINDOW_LINES)]
        return F.struct(F.xxhash64(*[p["h"] for p in parts]).alias("h"), F.hash(*[p["g"] for p in parts]).alias("g"))

    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))


def later_windows(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key`` and the sorted positions ``at`` of all windows that occur earlier too."""
    keyed = docs.select("id", F.xxhash64("text").alias("text_key"), line_hashes(F.col("text")).alias("lines"))
    windows = materialized(keyed.select("id", "text_key", F.posexplode(window_hashes(F.col("lines"))).alias("pos", "w"))
                           .select("id", "text_key", "pos", "w.h", "w.g"))
    # All windows are shuffled once, to stand in order beside their equals. Only the very common ones, which would
    # meet in one task, stay where they are and are compared with the first of their kind.
    tried = windows.sample(TRIED_SHARE, seed=1).groupBy("h", "g").count()
    common = F.broadcast(materialized(tried.where(F.col("count") > (tried.agg(F.sum("count")).first()[0] or 0) / HOT_KEYS).select("h", "g")))
    order = Window.partitionBy("h", "g").orderBy("id", "text_key", "pos")
    later = (windows.join(common, ["h", "g"], "left_anti").withColumn("nth", F.rank().over(order))
             .where("nth > 1").select("id", "text_key", "pos"))
    place = F.struct("id", "text_key", "pos")
    often = windows.join(common, ["h", "g"])
    first = F.broadcast(often.groupBy("h", "g").agg(F.min(place).alias("first")))
    later = later.unionByName(often.join(first, ["h", "g"]).where(place > F.col("first")).select("id", "text_key", "pos"))
    return later.groupBy("id", "text_key").agg(F.sort_array(F.collect_set("pos")).alias("at"))


def without_windows(lines: Column, at: Column) -> Column:
    """``lines`` without those covered by windows that begin at the sorted positions ``at``.

    Overlapping windows merge: what stays is the stretches between the end of one
    window and the begin of the next.
    """
    begins = F.concat(at, F.array(F.size(lines)))
    ends = F.concat(F.array(F.lit(0)), F.transform(at, lambda p: p + WINDOW_LINES))

    def stretch(end: Column, i: Column) -> Column:
        return F.slice(lines, end + 1, F.greatest(F.get(begins, i) - end, F.lit(0)))

    return F.flatten(F.transform(ends, stretch))


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` cleaned; all other columns and rows stay."""
    cut = later_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    d, text = docs.alias("d"), F.col(f"d.`{text_col}`")
    # The lines are a column of their own, so that they are made once and not for every stretch that stays.
    found = (d.join(cut.alias("cut"), F.col(f"d.`{id_col}`").eqNullSafe(F.col("cut.id"))
                    & (F.xxhash64(text) == F.col("cut.text_key")), "left")
             .select(F.struct("d.*").alias("row"), "cut.at", F.when(F.col("cut.at").isNotNull(), lines_of(text)).alias("lines")))
    left = F.substring(F.array_join(without_windows(F.col("lines"), F.col("at")), ""), 2, 2**31 - 1)
    clean = F.when(F.col("at").isNull(), F.col("row").getField(text_col)).otherwise(left)
    return found.select(*[clean.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id, its text without repeated passages, and how many characters it lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("n_chars"))
    return remove_repeated_windows(docs).select(
        "doc_id", "text", F.coalesce(F.col("n_chars") - F.length("text"), F.lit(0)).alias("chars_removed"))
