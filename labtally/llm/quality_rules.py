"""Rule-based quality filters for documents and their source hosts.

If most of a host's pages fail the rules, its passing pages are rejected too. Raw failure rates
would reject a small host for a single bad page, so each rate is shrunk towards a beta prior fitted
across all hosts. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.corpus import materialize_step, sanitized_text
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import SizedJoinSide, CandidateSet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (4.0, 1000.0)


@dataclass(frozen=True)
class Rules:
    """Quality thresholds.

    The first two are the base rules. The repetition and symbol thresholds are percentages.
    """

    min_words: int = 50
    max_repeated_words: int = 50
    max_symbols_per_word: int = 30
    max_repeated_lines: int = 70
    max_mean_word_chars: int = 20
    max_host_failure_rate: float = 0.5


def judge_documents(
    documents: DataFrame, rules: Rules = Rules(), host: Column | str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, its quality metrics, and whether it is ``kept``.

    Words are split on ASCII whitespace. The metrics are ``n_words``; ``word_chars``, the code
    points in those words; ``n_symbols``, symbols typical of leftover markup; ``n_dup_lines``,
    non-blank lines that duplicate an earlier one; and ``n_repeat_words``, words covered by a
    repeated trigram.

    A document is kept unless it fails a rule (``rules_failed``, which ``base_failed`` implies) or
    its host's smoothed ``host_failure_rate`` exceeds the threshold (``host_rejected``). For web
    pages, pass ``host=F.try_parse_url("url", F.lit("HOST"))``.

    Every row is evaluated and counts towards its host, even with a null or duplicate id. A null
    text has no words. A row with a null host has no failure rate and is filtered by the rules only.
    """
    result_columns = [
        "base_failed",
        "kept",
        "rules_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    ]
    return _judged(documents, rules, host).select("doc_id", *MEASURES, *result_columns)


def keep_good_documents(
    documents: DataFrame, rules: Rules = Rules(), host: Column | str = "source"
) -> DataFrame:
    """Return the rows that :func:`judge_documents` keeps, with all their original columns."""
    key_columns = [F.xxhash64("doc_id"), _digest(host)]
    rejected = (
        _judged(documents, rules, host)
        .filter("NOT kept")
        .select(key_columns[0], "digest")
    )
    rejected_keys = CandidateSet(
        rejected.toDF("id", "digest").distinct(), "id", "digest"
    ).keys
    keyed = documents.select(F.struct("*"), *key_columns).toDF(
        "row", *rejected_keys.columns
    )
    return keyed.join(rejected_keys, rejected_keys.columns, "left_anti").select("row.*")


def host_verdicts(rule_results: DataFrame, max_rate: float) -> DataFrame:
    """Compute the smoothed ``rules_failed`` rate per ``host`` and flag those above ``max_rate``."""
    by_host = rule_results.dropna(subset="host").groupBy("host")
    raw_rate = F.col("failures") / F.col("documents")
    hosts, moments = materialize_step(
        by_host.agg(
            F.count("*").alias("documents"),
            F.count_if("rules_failed").alias("failures"),
        ),
        "hosts",
        mean=F.avg(raw_rate),
        variance=F.var_samp(raw_rate),
        noise=F.avg(1 / F.col("documents")),
    )
    alpha, beta = beta_prior(moments["mean"], moments["variance"], moments["noise"])
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": smoothed_rate > max_rate}
    )


def beta_prior(
    mean: float | None, variance: float | None, noise: float | None
) -> tuple[float, float]:
    """Fit a beta prior for the true failure rates by the method of moments.

    ``noise`` is the mean of 1 / documents, the fraction of the maximum possible variance expected
    from sampling alone. Hosts are weighted equally so that large hosts do not dominate the prior.
    """
    min_weight, max_weight = _PRIOR_WEIGHTS
    mean, weight = mean or 0.0, max_weight
    if variance and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            weight = min(max(1 / correlation - 1, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def _judged(documents: DataFrame, rules: Rules, host: Column | str) -> DataFrame:
    """Compute document metrics once, then join the host-level results back onto them."""
    texts = documents.select("doc_id", host, sanitized_text(), _digest(host))
    texts = texts.toDF("doc_id", "host", "text", "digest")
    rule_results, _ = materialize_step(
        _with_failures(_measured(texts), rules), "measures"
    )
    host_results = host_verdicts(rule_results, rules.max_host_failure_rate).drop(
        "documents", "failures"
    )
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    return broadcast_or_salted_join(
        rule_results, SizedJoinSide(host_results), ["host"], "left"
    ).withColumns(
        {
            "host_rejected": is_host_rejected,
            "kept": ~F.col("rules_failed") & ~is_host_rejected,
        }
    )


def _digest(host: Column | str) -> Column:
    """Hash the text and host to distinguish rows that share an id but may get different results."""
    return F.xxhash64(sanitized_text(), host)


def _measured(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its metrics. Each array gets its own column so it is computed once."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    split_df = texts.withColumns(
        {"words": F.regexp_extract_all("text", F.lit(WORD), 0), "lines": lines}
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return (
        split_df.withColumns(
            {name: value.cast("bigint") for name, value in metrics.items()}
        )
        .withColumn("windows", _sorted_windows(F.col("words")))
        .withColumn(
            "n_repeat_words", _words_in_repeats(F.col("windows")).cast("bigint")
        )
        .drop("text", "words", "lines", "windows")
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent.

    The last two trigrams are padded with nulls, so they never match another.
    """
    shifted = [F.slice(words, start, F.size(words)) for start in (1, 2, 3)]
    positions = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)))
    return F.sort_array(
        F.arrays_zip(F.arrays_zip(*shifted).alias("gram"), positions.alias("at"))
    )


def _words_in_repeats(trigrams: Column) -> Column:
    def get_repeated_positions(current: Column, following: Column) -> Column:
        positions = [
            trigram["at"] + offset
            for trigram in (current, following)
            for offset in range(3)
        ]
        return F.when(current["gram"] == following["gram"], F.array(*positions))

    repeated_positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(repeated_positions))))


def _with_failures(metrics_df: DataFrame, rules: Rules) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", rules.max_repeated_words, "n_words"
    )
    other_failed = (
        exceeds_percent("n_symbols", rules.max_symbols_per_word, "n_words")
        | exceeds_percent("n_dup_lines", rules.max_repeated_lines, "n_lines")
        | (F.col("word_chars") > rules.max_mean_word_chars * F.col("n_words"))
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "rules_failed": base_failed | other_failed}
    )
