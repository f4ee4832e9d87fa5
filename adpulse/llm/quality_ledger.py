"""Quality rules as a ledger: every rule is measured once, and its failure kept as one bit.

The ledger holds a document's measurements and a bitmask of the rules it fails. A policy is a version's
set of rules, also a bitmask, so applying another policy or asking what a rule alone removes is a matter
of bitwise operations on the ledger; the texts are not read again. All of it runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.expressions import let, window_hashes

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Words in a window that counts as repeated when it is found twice in a text.
WINDOW = 5

#: Rules by bit position; a document fails where the condition holds.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 0.2 * n_words AND n_symbols >= 10",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "capitals": "n_capitals > 0.6 * word_chars AND n_words >= 10",
    "long_words": "word_chars > 20 * n_words AND n_words >= 10",
}

#: Rules that reject a document, by version. A version is never changed; a new one is added.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words"),
}

CURRENT = "v1"


def policy_mask(policy: str) -> int:
    return sum(1 << [*RULES].index(rule) for rule in POLICIES[policy])


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash equals a neighbour's; windows are (h, i) sorted by hash."""
    same = F.filter(windows, lambda x, j: (x["h"] == F.get(windows, j + 1)["h"]) | (x["h"] == F.get(windows, j - 1)["h"]))
    starts = F.sort_array(F.transform(same, lambda x: x["i"]))

    def add(total: Column, i: Column) -> Column:
        n = total["n"] + (i + WINDOW - F.greatest(total["upto"], i)).cast("long")
        return F.struct(n.alias("n"), (i + WINDOW).alias("upto"))

    return F.aggregate(starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")), add, lambda total: total["n"])


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with what the rules need: numbers of words, their characters, symbols, capital
    letters, lines with a word, such lines equal to an earlier one, and words in repeated windows.

    Words are runs without ASCII white space. A null or empty text gives zeros.
    """
    rows = docs.select(F.col(doc_id), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = rows.select(
        doc_id,
        F.expr(rf"filter(split(_text, r'{WHITE_SPACE}'), w -> w != '')").alias("words"),
        F.expr(rf"filter(split(_text, '\n'), l -> l rlike r'[^\x20\x09-\x0D]')").alias("lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    rows = rows.withColumn("hashes", window_hashes(F.col("words"), WINDOW))
    # Most texts repeat no window; only the others are sorted to bring equal windows together.
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    return rows.select(
        doc_id,
        F.size("words").cast("long").alias("n_words"),
        F.expr("CAST(char_length(array_join(words, '')) AS long)").alias("word_chars"),
        "n_symbols",
        F.expr("CAST(size(lines) - size(array_distinct(lines)) AS long)").alias("n_dup_lines"),
        F.coalesce(F.when(repeats, let(placed, _covered)), F.lit(0)).alias("n_repeat_words"),
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements, and failed_rules: bit k is set where the document fails rule k of RULES."""
    bits = " + ".join(f"IF({condition}, {1 << k}L, 0L)" for k, condition in enumerate(RULES.values()))
    return measure(docs, doc_id, text).withColumn("failed_rules", F.expr(bits))


def apply_policy(rows: DataFrame, policy: str, kept: str = "kept") -> DataFrame:
    """Add a column that tells whether the policy keeps the document."""
    return rows.withColumn(kept, F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: n_failed documents, and n_only, which the policy would keep without it.

    The ledger is first counted by the bits that the policy looks at, which gives at most one row for each
    set of rules, however many documents there are. An empty ledger gives no rows.
    """
    mask = policy_mask(policy)
    patterns = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << [*RULES].index(rule)).alias("bit")) for rule in POLICIES[policy]])
    each = patterns.select("bits", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
