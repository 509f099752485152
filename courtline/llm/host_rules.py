"""Quality rules judged per document and per host.

Every document is tested by rules on its length and its repetition, and for
its host also on symbols, repeated lines and the length of its words.  The
failures are added up per host, and each host's failure rate is drawn
towards that of all hosts by a beta prior fitted to the hosts themselves,
so a host with few documents is not judged on them alone.  A host whose
rate stays too high is turned down with all its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.frames import join_one_row
from courtline.llm.spread import join_group_values
from courtline.llm.words import SPACE_RUN, words_of
from courtline.session import reliable_checkpoint

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.5
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
# Mean characters of a word: running text of any language with spaces between words lies well within.
WORD_LENGTHS = (2, 12)
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, source``, the rule measures of each whole text, and ``junk``.

    ``junk`` tells that the text has too many symbols or repeated lines, or
    words too short or too long for running text.

    ``n_repeat_words`` counts the words in windows of three words that occur
    more than once in the text, first occurrence included.  Windows are
    compared by 64-bit hash; only texts in which a hash repeats have their
    hashes sorted, each with its position.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    d = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                    F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("bigint").alias("word_chars"),
                    (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                    lines.alias("lines"), words_of(text).alias("words"), text.alias("text"))
    window = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                         lambda i: F.xxhash64(*[F.get(F.col("words"), i + (k - 1)) for k in range(WINDOW)]))
    n_words, dup_lines = F.size("words"), F.size("lines") - F.size(F.array_distinct("lines"))
    shortest, longest = WORD_LENGTHS
    odd_words = (F.col("word_chars") < shortest * n_words) | (F.col("word_chars") > longest * n_words)
    junk = ((100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
            | (100 * dup_lines > MAX_DUP_LINE_PERCENT * F.size("lines")) | (odd_words & ~F.col("text").rlike(UNSPACED)))
    d = d.select("doc_id", "source", "word_chars", "n_symbols", n_words.cast("bigint").alias("n_words"),
                 dup_lines.cast("bigint").alias("n_dup_lines"), junk.alias("junk"),
                 F.when(F.size("words") >= WINDOW, window).alias("windows"))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    again = F.filter("placed", lambda x, k: (x["h"] == F.get(F.col("placed"), k + 1)["h"])
                     | ((k > 0) & (x["h"] == F.get(F.col("placed"), k - 1)["h"])))
    covered = F.flatten(F.transform(again, lambda x: F.array(*[x["i"] + k for k in range(WINDOW)])))
    repeated = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
    return d.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "junk",
                    F.when(F.col("placed").isNull(), F.lit(0)).otherwise(repeated).cast("bigint").alias("n_repeat_words"))


def host_failure_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate`` to a table of hosts with ``docs`` and ``failed``: the failure rate under the fitted prior.

    The prior's mean and strength come from the mean and variance of the
    hosts' rates, less the variance that chance alone gives.  Hosts that
    differ no more than by chance all get the common mean.
    """
    own = F.col("failed") / F.col("docs")
    fit = hosts.agg(F.avg(own).alias("mean"), F.coalesce(F.var_pop(own), F.lit(0.0)).alias("var"),
                    F.avg(1 / F.col("docs")).alias("per_doc"))
    chance = F.col("mean") * (1 - F.col("mean"))
    spread = F.greatest(F.col("var") - chance * F.col("per_doc"), F.lit(1e-9))
    fit = fit.select("mean", F.greatest(chance / spread - 1, F.lit(0.0)).alias("strength"))
    rate = (F.col("failed") + F.col("strength") * F.col("mean")) / (F.col("docs") + F.col("strength"))
    return join_one_row(hosts, fit).withColumn("rate", rate).drop("mean", "strength")


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, host_rate``.  A document fails the
    base rules when it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them are repeated.  It is kept when it
    passes and its host (``source``; null is a host of its own) fails at a
    rate of ``max_host_failure`` or less; junk counts as failed there, too.
    A null text has no words.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    name = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    rows = reliable_checkpoint(measure_texts(docs).withColumn("base_failed", failed).withColumn("host", name))
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("docs"),
                                     F.count_if(F.col("base_failed") | F.col("junk")).alias("failed"))
    rates = host_failure_rates(hosts).select("host", F.col("rate").alias("host_rate"))
    return (join_group_values(rows, rates, "host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_failure))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "host_rate"))
