"""Removal of template lines that recur across documents, in DataFrame functions only.

Lines are parsed by a tree of fixed depth: by their number of tokens, then by their leading
tokens.  Tokens with digits are variable fields from the start.  The tokens after the lead
are cut into STRETCHES by position; lines of one leaf that agree in all stretches but one
are instances of one template, with that stretch as a variable field.  A template found in
many documents is boilerplate, and its lines are dropped.  Lines of few tokens have no variable
field, not even for digits: they recur only if they are equal.

A document whose lines recur together in one other document of about the same length is a
copy rather than a text with boilerplate around it.  It stays as it is, for the near-duplicate
step to judge; else a text with many copies would vanish from all of them.  To find such a
document, each template names two of those that it lies in, the first and last by a hash:
templates that lie in the same documents name the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import let, row_key, settle, small_or_shuffled, unused_name, words_of

LEADING_TOKENS = 3
STRETCH_BITS = 2
STRETCHES = 1 << STRETCH_BITS
#: Lines with fewer tokens recur only as a whole.
MIN_TOKENS = 5
#: A template found in so many documents is boilerplate.
MIN_DOCUMENTS = 10
#: Percentage of its words, and of the other's, that a copy has in common with one other document.
COPY_PERCENT = 90
#: Low bits of a document's name that hold its number of words.
SIZE_BITS = 20


def template_keys(tokens: Column) -> Column:
    """One key per template that a line of these tokens can be an instance of; short lines have none."""
    def cut(j: int) -> Column:
        return F.shiftright((F.size(tokens) - LEADING_TOKENS) * j, STRETCH_BITS) + LEADING_TOKENS + 1

    stretches = F.array(*[F.xxhash64(F.slice(tokens, cut(j), cut(j + 1) - cut(j))) for j in range(STRETCHES)])
    lead = F.xxhash64(F.size(tokens), *[F.get(tokens, F.lit(i)) for i in range(LEADING_TOKENS)])
    keys = let(lead, lambda head: let(stretches, lambda s: F.array(*[F.xxhash64(head, F.lit(free), *[
        F.get(s, F.lit(j)) for j in range(STRETCHES) if j != free]) for free in range(STRETCHES)])))
    return F.when(F.size(tokens) >= MIN_TOKENS, keys).otherwise(F.array().cast("array<bigint>"))


def _lines(text: Column) -> Column:
    """The lines of a text as structs of their number of words and their template keys."""
    text = F.coalesce(text, F.lit(""))
    masked = F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "0")).otherwise(text)
    return let(F.split(text, "\n"), lambda plain: F.transform(F.split(masked, "\n"), lambda line, i: let(words_of(line), lambda tokens: F.struct(
        F.size(tokens).alias("words"), F.when(F.size(tokens).between(1, MIN_TOKENS - 1), F.array(
            F.xxhash64(F.size(tokens), F.array_join(words_of(F.get(plain, i)), " ")))).otherwise(template_keys(tokens)).alias("keys")))))


def _all_words(lines: Column) -> Column:
    return F.coalesce(F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"]), F.lit(0))


def _name(row: Column, words: Column) -> Column:
    """A document's name: a hash, with its number of words in the low bits."""
    return F.shiftleft(F.shiftright(F.xxhash64(row), SIZE_BITS), SIZE_BITS) + F.least(words, F.lit((1 << SIZE_BITS) - 1))


def recurring_templates(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Templates that lie in at least ``min_documents`` rows of ``docs``, not all of them equal.

    Returns ``key, first, last``; the latter are the names of two documents with the template.
    """
    lines = docs.select(row_key("doc_id", "text").alias("row"), _lines(F.col("text")).alias("lines"))
    keys = F.array_distinct(F.flatten(F.transform("lines", lambda line: line["keys"])))
    return lines.select(_name(F.col("row"), _all_words(F.col("lines"))).alias("name"), keys.alias("keys")) \
        .select("name", F.explode_outer("keys").alias("key")) \
        .where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("first"), F.max("name").alias("last")) \
        .where((F.col("n") >= min_documents) & (F.col("first") < F.col("last"))).select("key", "first", "last")


def _copies(shared: DataFrame, percent: int) -> DataFrame:
    """Rows of which one other document has so many words in the same lines that either is a copy."""
    other_words = F.col("other").bitwiseAND(F.lit((1 << SIZE_BITS) - 1))
    return shared.groupBy("_row", "all_words", "other").agg(F.sum("words").alias("common")).where(
        (F.col("other") != _name(F.col("_row"), F.col("all_words"))) & (100 * F.col("common") >= percent * F.greatest("all_words", other_words))).select("_row").distinct()


def drop_template_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, copy_percent: int = COPY_PERCENT) -> DataFrame:
    """All documents with their recurring template lines removed; copies of others stay whole.

    ``docs`` needs ``doc_id`` and ``text``; all columns are kept, and ``dropped_lines`` is
    added (a column of that name is replaced).  The other lines keep their text and order.
    NULL texts stay NULL.  Rows equal in doc_id and text are treated alike.
    """
    row, dropped = unused_name(docs, "row"), unused_name(docs, "dropped")
    known = small_or_shuffled(recurring_templates(docs, min_documents))
    # each line carries its document's name, number of words and own place
    lines = docs.select(row_key("doc_id", "text").alias("_row"), _lines(F.col("text")).alias("lines")) \
        .select("_row", "lines", _all_words(F.col("lines")).alias("all_words")) \
        .select("_row", "all_words", F.posexplode_outer("lines").alias("line", "l"))
    shared = settle(lines.select("_row", "all_words", "line", "l.words", F.explode_outer("l.keys").alias("key")).where("key IS NOT NULL")
                    .join(known, "key").select("_row", "all_words", "line", "words", F.explode(F.array("first", "last")).alias("other")).distinct())
    found = shared.groupBy("_row").agg(F.collect_set("line").alias(dropped)).join(_copies(shared, copy_percent), "_row", "left_anti").withColumnRenamed("_row", row)
    places = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), F.col(dropped))
    kept = F.array_join(let(F.split("text", "\n"), lambda every: F.transform(places, lambda i: F.get(every, i))), "\n")
    plain = docs.drop("dropped_lines")
    return plain.withColumn(row, row_key("doc_id", "text")).join(found, row, "left") \
        .withColumn("text", F.when(F.col(dropped).isNull(), F.col("text")).otherwise(kept)) \
        .withColumn("dropped_lines", F.coalesce(F.array_size(dropped), F.lit(0))).drop(row, dropped)
