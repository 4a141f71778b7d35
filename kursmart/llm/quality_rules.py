"""Quality rules judged per document and per host, in DataFrame expressions only.

Each rule marks single documents. Per host and rule, the share of marked documents is shrunk
towards the corpus with a beta prior fitted to all hosts, so a host with few documents is not
condemned by one of them. A host with too large a share under any rule is rejected, and so are its
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursmart.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 3


def text_measures(docs: DataFrame) -> DataFrame:
    """(id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a frame (id, host, text).

    ``n_repeat_words`` counts words inside three-word sequences that the text holds twice or more:
    the sequences' hashes are sorted with their places, equal neighbours are kept, and their places
    are put back in order to count what they cover.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
    measured = docs.select(
        "id",
        "host",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    counted = ["id", "host", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols"]
    counted.append((F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    last = F.size("words") - REPEAT_WINDOW
    hashed = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.xxhash64(*(F.get("words", i + k) for k in range(REPEAT_WINDOW))).alias("h"), i.alias("i")),
    )
    hashed = F.when(last >= 0, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    rows = measured.select(*counted, hashed.alias("seen"))
    twice = F.filter("seen", lambda x, k: (F.get("seen", k - 1)["h"] == x["h"]) | F.coalesce(F.get("seen", k + 1)["h"] == x["h"], F.lit(False)))
    rows = rows.select(*rows.columns[:-1], F.sort_array(twice["i"]).alias("starts"))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("at")),
        lambda state, i: F.struct((state["n"] + F.least(F.lit(REPEAT_WINDOW), i - state["at"])).alias("n"), i.alias("at")),
    )["n"]
    return rows.select(*rows.columns[:-1], covered.cast("long").alias("n_repeat_words"))


def document_rules() -> dict:
    """Name and condition of each rule; a document fails it where the condition holds."""
    n = F.col("n_words")
    return {
        "short": n < 50,
        "repetitive": F.col("n_repeat_words") * 100 > n * 50,
        "symbols": F.col("n_symbols") * 10 > n,
        "repeated_lines": F.col("n_dup_lines") * 5 > n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
    }


def host_verdicts(failures: DataFrame, rules: list[str], most: float) -> DataFrame:
    """(host, host_rate, host_kept) of a frame with the columns host and one boolean per rule.

    The prior of each rule has the mean and the spread of the hosts' shares, weighted by documents
    (method of moments); ``host_rate`` is the largest shrunk share over the rules.
    """
    hosts = materialize(
        failures.filter("host is not null").groupBy("host").agg(F.count("*").alias("n"), *(F.sum(F.col(r).cast("long")).alias(r) for r in rules))
    )
    fits = []
    for r in rules:
        share = F.col(r) / F.col("n")
        fits += [F.sum(r) / F.sum("n"), F.sum(share * share * F.col("n")) / F.sum("n")]
    prior = hosts.agg(F.count("*"), F.sum("n"), *fits).first()
    if not prior[0]:
        return hosts.select("host", F.lit(0.0).alias("host_rate"), F.lit(True).alias("host_kept"))
    per_host = prior[1] / prior[0]
    shrunk = []
    for i, r in enumerate(rules):
        mean, square = prior[2 + 2 * i], prior[3 + 2 * i]
        noise = mean * (1 - mean) / per_host
        spread = max(square - mean * mean - noise, 1e-6)  # between hosts, without that of counting
        strength = max(mean * (1 - mean) / spread - 1, 1.0)
        shrunk.append((F.col(r) + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))
    rate = F.greatest(*shrunk)
    return hosts.select("host", rate.alias("host_rate"), (rate <= most).alias("host_kept"))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", most: float = 0.5
) -> DataFrame:
    """Per row its measures, ``base_failed`` (too short or repetitive), its host's rate and ``kept``.

    A document is kept if it does not fail by itself and its host's shrunk share of failures is at
    most ``most`` under every rule.

    * null and empty texts have no words and fail as too short;
    * rows without a host are judged by themselves;
    * repeated rows count as often as they occur.

    Other columns of ``docs`` are neither read nor returned.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    measures = materialize(text_measures(rows))
    rules = document_rules()
    failures = measures.select("host", *(condition.alias(name) for name, condition in rules.items()))
    verdicts = host_verdicts(failures, list(rules), most)
    failed = rules["short"] | rules["repetitive"]
    return (
        measures.join(verdicts, "host", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce("host_kept", F.lit(True)))
        .select(F.col("id").alias(id_col), F.col("host").alias(host_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept")
    )
