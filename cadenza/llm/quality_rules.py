"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves two things: the
measurement it looked at and one bit in ``failures``. A policy is a named
mask over those bits, so a new policy, or the question "what would this rule
alone remove?", needs no second look at the texts.

Words are runs of characters other than space and the control characters 9
to 13. A NULL text has no words. Everything is a Spark expression on a single row: nothing is
shuffled, and a document's cost depends on its own length only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.inputs import free_name, let, read_corpus_table

_GAP = r"[\x20\x09-\x0D]+"

#: Rule name -> failure bit. Bits are never reused, so stored ledgers stay readable.
RULES = {
    "too_few_words": 0,
    "repeated_phrases": 1,
    "symbol_noise": 2,
    "repeated_lines": 3,
    "odd_word_length": 4,
}

#: Policy version -> the rules that reject a document under it.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "symbol_noise", "repeated_lines",
           "odd_word_length"),
}
CURRENT_POLICY = "v1"


def policy_mask(policy: str) -> int:
    """The policy's rules as a bit mask."""
    return sum(1 << RULES[rule] for rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs again in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        def from_sorted(s: Column) -> Column:
            def again(x, k):
                return (F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                        | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))

            spots = F.transform(F.filter(s, again),
                                lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
            return F.size(F.array_distinct(F.flatten(spots)))

        # Equal windows stand side by side once sorted; texts without any skip the sort.
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(ordered, from_sorted))

    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(hashes, covered))


def quality_ledger(text: Column) -> Column:
    """A struct with each measurement and the ``failures`` bits of one text."""

    def judged(m: Column) -> Column:
        n = m["n_words"]
        failed = {
            "too_few_words": n < 50,
            "repeated_phrases": m["n_repeat_words"] * 100 > n * 50,
            "symbol_noise": m["n_symbols"] * 10 > n,
            "repeated_lines": m["n_dup_lines"] * 2 > m["n_lines"],
            "odd_word_length": (m["word_chars"] < n * 3) | (m["word_chars"] > n * 12),
        }
        bits = F.lit(0).cast("bigint")
        for rule, test in failed.items():
            bits = bits + F.when(test, F.lit(1 << RULES[rule])).otherwise(0).cast("bigint")
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[c].alias(c) for c in names], bits.alias("failures"))

    def measured(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

        def of_words(w: Column) -> Column:
            return let(lines, lambda ls: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("bigint")
                .alias("n_symbols"),
                F.size(ls).cast("bigint").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
                _repeated_words(w).cast("bigint").alias("n_repeat_words")))

        return let(F.array_remove(F.split(t, _GAP), ""), of_words)

    return let(let(F.coalesce(text.cast("string"), F.lit("")), measured), judged)


def passes(ledger: Column, policy: str = CURRENT_POLICY) -> Column:
    """True where no rule of the policy failed."""
    return ledger["failures"].bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def keep_good_documents(docs: DataFrame, text: str = "text",
                        policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents the policy accepts, with all their columns."""
    return docs.filter(passes(quality_ledger(docs[text]), policy))


def rule_ablation(docs: DataFrame, text: str = "text",
                  policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it rejects.

    Documents are first counted per failure pattern (at most two to the
    number of rules), so the second step works on a handful of rows.
    """
    patterns = (docs.select(quality_ledger(docs[text])["failures"].alias("failures"))
                .groupBy("failures").count())
    mask = policy_mask(policy)
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r]).cast("bigint").alias("bit"))
        for r in POLICIES[policy]])).alias("r")
    failed = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("failures").bitwiseAND(F.lit(mask).cast("bigint")) == F.col("r.bit")
    return (patterns.select("failures", "count", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(alone, F.col("count"))), F.lit(0)).alias("removed_alone")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdicts of every document."""
    docs = read_corpus_table(spark, base_dir, "documents")
    q = free_name(docs, "ledger")
    judged = docs.select("doc_id", quality_ledger(docs["text"]).alias(q))
    m = F.col(q)
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        (~passes(m, "base")).alias("base_failed"), passes(m).alias("kept"),
        m["failures"].alias("failures"))
