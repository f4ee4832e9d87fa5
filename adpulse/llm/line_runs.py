"""Removes runs of lines that stand earlier in the corpus, found by winnowing.

Lines without a letter or digit (blank ones, brackets, rules) count for nothing: runs go on across them. A gram
is the shortest run from a line on that holds `gram` bytes. Of the grams within every `window` bytes, the one
with the least hash is kept as a fingerprint. So two equal runs of that size share a fingerprint at the same
place, however the lines around them differ. Fingerprints are joined with their first place in the corpus,
matches are extended both ways over equal lines, and the later run goes. A run with fewer bytes than a gram
always stays, so headings and short common lines do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import let

#: Bytes from which a repeated run may go, about ten words; and from which it is sure to be found.
GRAM, WINDOW = 60, 120
#: Most lines of a gram and of a window.
MAX_LINES = 16

#: A fingerprint with more than this share of all places is hot. There are at most 10,000 such fingerprints.
HOT_SHARE = 1e-4


def _lines(text: Column) -> Column:
    """Number, hash and bytes of each line that holds a letter or digit."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, at: F.struct(at.alias("at"), F.btrim(line, F.lit(" \t\r\x0b\x0c")).alias("line")))
    worded = F.filter(lines, lambda x: x["line"].rlike(r"[\p{L}\p{N}]"))
    return F.transform(worded, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"), F.octet_length(x["line"]).alias("size")))


def _reach(lines: Column, size: int) -> Column:
    """How many of the lines, from the first on, hold `size` bytes; null if all don't."""
    none = F.struct(F.lit(0).alias("bytes"), F.lit(0).alias("n"))

    def add(total: Column, line: Column) -> Column:
        more = F.struct((total["bytes"] + line["size"]).alias("bytes"), (total["n"] + 1).alias("n"))
        return F.when(total["bytes"] >= size, total).otherwise(more)

    return F.aggregate(lines, none, add, lambda total: F.when(total["bytes"] >= size, total["n"]))


def _grams(lines: Column, gram: int, window: int) -> Column:
    """The gram that starts at each line: its key, start, number of lines, and the end of the window from there on."""

    def from_line(_: Column, start: Column) -> Column:
        def described(n: Column) -> Column:
            key = F.when(n.isNotNull(), F.xxhash64(F.transform(F.slice(lines, start + 1, F.coalesce(n, F.lit(0))), lambda x: x["hash"])))
            end = start + F.coalesce(_reach(F.slice(lines, start + 1, MAX_LINES), window), F.lit(MAX_LINES))
            return F.struct(key.alias("key"), start.alias("start"), n.alias("n"), end.alias("end"))

        return let(_reach(F.slice(lines, start + 1, MAX_LINES), gram), described)

    return F.filter(F.transform(lines, from_line), lambda x: x["key"].isNotNull())


def _window_minima(grams: Column) -> Column:
    """The least gram of each window, each once and in order."""

    def least(first: Column, k: Column) -> Column:
        inside = F.filter(F.slice(grams, k + 1, MAX_LINES), lambda x: x["start"] + x["n"] <= first["end"])
        return F.array_min(F.transform(inside, lambda x: F.struct(x["key"].alias("key"), x["start"].alias("start"), x["n"].alias("n"))))

    def new(minimum: Column, k: Column, all_: Column) -> Column:
        return F.coalesce(F.get(all_, k - 1)["start"] != minimum["start"], F.lit(True))

    return let(F.transform(grams, least), lambda all_: F.filter(all_, lambda minimum, k: new(minimum, k, all_)))


def _places(lines: Column, minima: Column, window: int) -> Column:
    """Each fingerprint with its lines' numbers and a window of lines on both sides, the nearest first.

    The next fingerprint of a run is no farther, so extensions over these lines leave no gap.
    """

    def near(side: Column) -> Column:
        return let(side, lambda x: F.slice(x, 1, F.coalesce(_reach(x, window), F.size(x))))

    def place(m: Column) -> Column:
        end, n_left = m["start"] + m["n"], F.least(m["start"], F.lit(MAX_LINES))
        return F.struct(
            m["key"].alias("key"),
            F.get(lines, m["start"])["at"].alias("at"),
            F.get(lines, end - 1)["at"].alias("last"),
            near(F.reverse(F.slice(lines, m["start"] - n_left + 1, n_left))).alias("left"),
            near(F.slice(lines, end + 1, MAX_LINES)).alias("right"),
        )

    return F.transform(minima, place)


def _farthest(own: str, other: str, near: str) -> Column:
    """Number of the last line up to which both sides are equal, going away from the match; `near` if none is."""
    same = F.zip_with(own, other, lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False)))
    n_same = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")
    return F.coalesce(F.get(own, n_same - 1)["at"], F.col(near))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Columns doc and runs: the first and last line, from 0, of each run that stands earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one. Rows without an id are left out,
    and rows that share an id count as one place: none of them goes because of another.
    """
    rows = docs.where(F.col(doc_id).isNotNull())
    found = let(_lines(F.col(text).cast("string")), lambda lines: let(let(_grams(lines, gram, window), _window_minima), lambda minima: _places(lines, minima, window)))
    places = rows.select(F.col(doc_id).alias("doc"), F.inline(found)).checkpoint()

    # The first place of a fingerprint comes from partial minima, so a common one is never gathered.
    first = places.groupBy("key").agg(F.min(F.struct("doc", "at", "left", "right")).alias("first"), F.max(F.struct("doc", "at")).alias("end"), F.count("*").alias("n"))
    first = first.where("(first.doc, first.at) != (end.doc, end.at)").drop("end").checkpoint()
    hot = F.broadcast(first.where(F.col("n") > HOT_SHARE * places.count()))
    others = places.join(hot.select("key"), "key", "left_anti").join(first, "key")
    later = places.join(hot, "key").unionByName(others).where("(doc, at) != (first.doc, first.at)")
    run = F.struct(_farthest("left", "first.left", "at").alias("first"), _farthest("right", "first.right", "last").alias("last"))
    return later.groupBy("doc").agg(F.collect_set(run).alias("runs"))


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The documents without runs of lines that stand earlier in the corpus, and n_lines_removed.

    With a run go the blank lines and brackets inside it. A null text stays null, and a text whose id is null
    stays as it is. Rows that share an id lose the same lines. Other columns are unchanged, but for one named
    n_lines_removed.
    """
    rows = docs.drop("n_lines_removed")
    runs = repeated_lines(rows, doc_id, text, gram, window)

    def marks(gone: Column) -> Column:
        """For each line up to the last one that goes: whether it goes."""

        def mark(line: Column, j: Column) -> Column:
            kept = line - F.coalesce(F.get(gone, j - 1) + 1, F.lit(0))
            return F.concat(F.array_repeat(F.lit(False), kept), F.array(F.lit(True)))

        return F.flatten(F.transform(gone, mark))

    # Formed before the join, so that no filter on the result can form them again for each line.
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["first"], run["last"])))))
    runs = runs.select(F.col("doc").alias("_doc"), let(gone, marks).alias("_marks"))
    joined = rows.join(runs, rows[doc_id] == F.col("_doc"), "left")
    left = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.coalesce(F.get("_marks", i), F.lit(False)))
    return joined.select(
        *[F.when(F.col("_marks").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")).alias(text) if c == text else F.col(c) for c in rows.columns],
        F.when(F.col(text).isNull() | F.col("_marks").isNull(), 0).otherwise(F.size(F.filter("_marks", lambda gone: gone))).alias("n_lines_removed"),
    )
