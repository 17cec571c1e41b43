"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Each word is closed by a terminator and written in all its rotations.  A rotation
that ends in the edited character shares everything before it with the same
rotation of the other word: of equally long words, that prefix is the rotation
without its last character; of words that differ in length, it is a whole rotation
of the shorter one.  So all near words meet under a common prefix, and one scan
over the sorted rotations finds them.

A prefix is followed by at most as many words as there are characters, so no group
grows with the corpus.  A scan tells each word how many neighbours it has and which
is the most frequent; pairs are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.llm.line_dedup import line_key
from sheetwise.operators.numbering import number_rows
from sheetwise.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 5  # characters of a word; shorter ones have too many neighbours by chance
LEAST_COUNT = 3  # occurrences of a word
LEAD = 2  # times that a word's form must be as frequent as the word
TERMINATOR = "\n"
LONGEST_KEY = 64  # characters; longer prefixes are compared by their digest


def words_in(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word (a run of letters, A-Z lower-cased) with the other columns of ``docs``."""
    runs = F.explode(F.split(text, f"[^{LETTERS}]+")).alias("word")
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")), runs).where("word != ''").withColumn("word", line_key(F.col("word")))


def near_words(words: DataFrame) -> DataFrame:
    """(rank, n_near, nearest) for words numbered by ``rank``: how many words are one
    edit away, and the smallest rank among them.  Words without any are left out."""
    at = F.col("at")
    length = F.length("word")
    turned = words.select("rank", "word", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    rotation = F.substring(F.concat("word", F.lit(TERMINATOR), "word"), at + 1, length + 1)
    turned = turned.select(
        "rank",
        rotation.alias("rotation"),
        length.alias("length"),
        at.alias("at"),
        # "ab" becomes "aab" at two places; only the first "a" of a run counts as inserted.
        ((at == 1) | (F.substring("word", at, F.lit(1)) != F.substring("word", at - 1, F.lit(1)))).alias("inserted"),
    )
    entry = lambda prefix, edited, inserted: F.struct(prefix.alias("prefix"), edited.alias("edited"), inserted.alias("inserted"))
    whole = entry(F.col("rotation"), F.lit(False), F.lit(False))
    skipping = entry(F.substring("rotation", F.lit(1), F.col("length")), F.lit(True), F.col("inserted"))
    entries = F.when(at == 0, F.array(whole)).otherwise(F.array(whole, skipping))
    prefix = F.when(F.length("prefix") <= LONGEST_KEY, F.col("prefix")).otherwise(F.md5(F.col("prefix").cast("binary")))
    keyed = turned.select("rank", F.inline(entries)).withColumn("prefix", prefix)

    edited = Window.partitionBy("prefix", "edited").orderBy("rank")
    everyone = Window.partitionBy("prefix")
    first = F.first("rank").over(edited.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inserted = F.col("edited") & F.col("inserted")
    seen = keyed.withColumns(
        {
            "peer": F.when(first < F.col("rank"), first).otherwise(F.lead("rank").over(edited)),
            "n_edited": F.count_if("edited").over(everyone),
            "n_inserted": F.count_if(inserted).over(everyone),
            "longer": F.min(F.when(inserted, F.col("rank"))).over(everyone),
            "shorter": F.min(F.when(~F.col("edited"), F.col("rank"))).over(everyone),
        }
    )
    shorter = F.when(F.col("inserted"), F.col("shorter"))
    found = seen.select(
        "rank",
        F.when(F.col("edited"), F.col("n_edited") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("n_inserted")).alias("n"),
        F.when(F.col("edited"), F.least("peer", shorter)).otherwise(F.col("longer")).alias("nearest"),
    )
    return found.where("n > 0").groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(rank, root) for links (rank, form): the end of each word's chain of forms.

    Each round doubles the steps taken, so a chain of k forms needs log2(k) rounds.
    """
    reached = materialize(forms.select("rank", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left")
        moved = materialize(moved.select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        reached = moved.drop("moved")


def group_spellings(
    words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, lead: int = LEAD
) -> DataFrame:
    """Each distinct word with its likely correct form.

    ``words`` has one row per occurrence in the column ``word``; null and short
    or rare words are left out, other columns are ignored.  Results: ``n``, the
    occurrences; ``n_near``, the words one edit away; ``form``, the most frequent
    of them (the first in order of code points, if several are) if it is ``lead``
    times as frequent, and its ``form_n``; ``root``, the end of the chain of
    forms, or the word itself.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    ranked = number_rows(counts.withColumn("rarity", -F.col("n")), ["rarity", "word"], "rank").drop("rarity")
    ranked = materialize(ranked, "ranked-words")
    near = near_words(ranked.select("rank", "word"))
    form = ranked.select(F.col("rank").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    leads = F.col("form_n") >= lead * F.col("n")
    found = ranked.join(near, "rank", "left").join(form, "nearest", "left")
    found = found.withColumns({c: F.when(leads, F.col(c)) for c in ("nearest", "form", "form_n")})
    found = materialize(found, "near-words")
    roots = last_forms(found.where("nearest is not null").select("rank", F.col("nearest").alias("form")))
    root = ranked.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    roots = roots.join(root, "root").select("rank", "root_word")
    return found.join(roots, "rank", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def document_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among the words of texts; null and empty ones have no words."""
    return group_spellings(words_in(docs.select(text), text))
