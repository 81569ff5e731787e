"""Quality rules for documents, and for hosts whose documents keep failing them.

Single documents are judged by simple text statistics. Failures are then added up
per host, each host's failure rate is shrunk towards the rate usual among all
hosts (a beta prior fitted to the hosts themselves, so that a host with three
documents isn't condemned for two failures), and documents of hosts over the limit
are turned down with the rest of the host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.tables import stored, without
from shopsignal.llm.words import sliced, split_words, windows

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"

#: Rule name -> condition on the statistics under which a document fails.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "n_dup_lines > 10 and 10 * n_dup_lines > n_words",
}
#: The rules that turn down a document by themselves; the others only count against its host.
DOCUMENT_RULES = ("too_short", "repetitive")


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(marks, offsets))


@sliced
def _statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets, bounds = words.data, words.offsets, words.bounds
    in_words = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    following = np.flatnonzero((data & 0xC0) == 0x80)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    runs, run_bounds = windows(words, 3)
    raw = data.tobytes()
    lines, repeats = [], []
    for i in range(len(texts)):
        own = [x for x in raw[offsets[i] : offsets[i + 1]].split(b"\n") if x.strip()]
        lines.append(len(own) - len(set(own)))
        _, group, counts = np.unique(runs[run_bounds[i] : run_bounds[i + 1]], return_inverse=True, return_counts=True)
        again = counts[group] > 1
        covered = np.zeros(len(again) + 2, bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        repeats.append(int(covered.sum()))
    columns = [
        np.diff(bounds),
        np.diff(in_words[bounds]) - _per_text(following, offsets),
        _per_text(np.flatnonzero(symbol[data]), offsets),
        lines,
        repeats,
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], STATISTICS)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics that the rules read, over whole texts.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one; blank lines don't count) and ``n_repeat_words``
    (words in three-word runs that occur again in the text). A NULL or empty text
    has zeros. Existing columns of these names are replaced.
    """
    measure = F.arrow_udf(_statistics, ", ".join(f"{c} long" for c in STATISTICS))
    df = without(df, *[c for c in STATISTICS if c != text])
    return df.select("*", measure(F.col(text)).alias("_statistics")).select(*df.columns, "_statistics.*")


def host_failure_rates(checked: DataFrame, host: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Per host and rule: documents, failures and the shrunk failure ``rate``.

    The prior of a rule is the beta distribution with the mean and the spread of the
    hosts' own rates, less the spread that small hosts show by chance. Rows without
    a host are left out. An empty table gives no rows.
    """
    flags = F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(F.expr(c), F.lit(False)).cast("long").alias("failed")) for n, c in rules.items()])
    counts = (
        checked.where(F.col(host).isNotNull())
        .select(F.col(host).alias("host"), F.explode(flags).alias("f"))
        .groupBy("host", "f.rule")
        .agg(F.count("*").alias("documents"), F.sum("f.failed").alias("failures"))
    )
    counts = stored(counts, "host-failures")
    mean, size = F.sum("failures") / F.sum("documents"), F.sum("documents")
    prior = counts.groupBy("rule").agg(
        mean.alias("mean"),
        (F.sum(F.col("failures") ** 2 / F.col("documents")) / size - mean**2 - mean * (1 - mean) * F.count("*") / size).alias("spread"),
    )
    weight = F.greatest(F.lit(1.0), F.least(F.lit(1e6), F.col("mean") * (1 - F.col("mean")) / F.greatest(F.col("spread"), F.lit(1e-9)) - 1))
    # One row per rule: small by construction.
    joined = counts.join(F.broadcast(prior.select("rule", "mean", weight.alias("weight"))), "rule")
    rate = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    return joined.select("host", "rule", "documents", "failures", rate.alias("rate"))


def judge_documents(df: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Every column but the text, the statistics, ``base_failed``, ``host_failed`` and ``kept``.

    ``host_failed``: one of the rules fails, by the shrunk rate, for more than
    ``max_rate`` of the host's documents. A document without a host is judged by
    itself. Repeated rows are judged and counted one by one.
    """
    columns = without(df, "base_failed", "host_failed", "kept").columns
    checked = stored(text_statistics(df.select(*columns), text).drop(text), "text-statistics")
    failed = F.coalesce(F.expr(" or ".join(f"({RULES[r]})" for r in DOCUMENT_RULES)), F.lit(False))
    rates = host_failure_rates(checked, host)
    bad = rates.where(F.col("rate") > max_rate).select(F.col("host").alias("_host")).distinct()
    return (
        checked.join(bad, checked[host] == bad["_host"], "left")
        .select(*checked.columns, failed.alias("base_failed"), F.col("_host").isNotNull().alias("host_failed"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )
