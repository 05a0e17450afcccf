"""Judge URLs by rules and, where no rule fits, by boosted trees on their wording.

The URLs that a rule decides are the labelled ones. Gradient-boosted trees learn
from them how allowed and blocked URLs differ in length, depth, digits, entropy,
parameters and in how often their host's suffix is blocked, and judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decadal.config import working_folder

# Labelled URLs that the trees are fitted to, at most.
TRAINING_URLS = 20_000
TREES = 12
DEPTH = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "host_length", "path_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters", "suffix_blocked")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


# Hosts and sections that are known to be good or bad.
RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path; both are empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"^(?s:.*?)://", ""), "#", 1)).otherwise(F.lit(""))
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, _UPPER, _LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    def count(text: Column, what: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(what)))

    length = F.greatest(F.length(url), F.lit(1))
    chars = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    seen = F.transform(chars, lambda c: (length - F.length(F.replace(url, c))).cast("double"))
    entropy = F.log2(length) - F.aggregate(seen, F.lit(0.0), lambda total, n: total + n * F.log2(n)) / length
    return {
        "length": length,
        "host_length": F.length(host),
        "path_length": F.length(path),
        "depth": count(path, "/"),
        "labels": count(host, "."),
        "hyphens": count(host, "-"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "entropy": entropy,
        "parameters": count(url, "="),
    }


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url", seed: int = 7) -> DataFrame:
    """Allow or block every URL.

    The longest rule that fits decides. Other URLs are judged by trees fitted to
    a sample of at most ``TRAINING_URLS`` different URLs that rules decided, drawn
    by hash; how often a suffix is blocked is counted over all of them.
    If rules decided nothing, or always alike, that verdict (else ``allow``)
    holds for all others. Returns ``(id, host, path, rule, verdict, score)``:
    ``score`` is the trees' leaning to block, null where a rule decided.

    Null and malformed URLs have an empty host and path and fit no rule.
    Repeated rows are judged alike. An empty table gives an empty table.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    found = F.lit(None).cast("string")
    verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = rule.fits(F.col("host"), F.col("path"))
        found, verdict = F.when(fits, rule.text).otherwise(found), F.when(fits, rule.verdict).otherwise(verdict)
    urls = pages.select(F.col(id_col), url.alias("__url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"rule": found, "verdict": verdict, "suffix": F.substring_index("host", ".", -1)})

    # a row for each suffix that rules name
    labelled = urls.where("rule is not null").select("__url", "host", "path", "suffix", (F.col("verdict") == "block").cast("double").alias("label")).distinct()
    counts = {row.suffix: (row.blocked, row.urls) for row in labelled.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("urls")).collect()}
    blocked, total = (sum(count[i] for count in counts.values()) for i in (0, 1))
    if blocked in (0, total):
        judged = urls.withColumn("score", F.lit(None).cast("double"))
        other = F.lit("block" if blocked else "allow")
    else:
        # how often a suffix is blocked, drawn towards the share of all, which also stands for unknown suffixes
        overall = F.lit(blocked / total)
        shares = F.create_map(*[F.lit(x) for suffix, (bad, n) in sorted(counts.items()) for x in (suffix, (bad + blocked / total) / (n + 1))])
        share = F.coalesce(F.try_element_at(shares, F.col("suffix")), overall)

        def with_features(rows: DataFrame, suffix_blocked: Column) -> DataFrame:
            features = _features(F.col("__url"), F.col("host"), F.col("path")) | {"suffix_blocked": suffix_blocked}
            rows = rows.withColumns({name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in features.items()})
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

        folder = working_folder(pages.sparkSession, "url_sample")
        labelled.orderBy(F.xxhash64("__url"), "__url").limit(TRAINING_URLS).write.parquet(folder)
        sample = pages.sparkSession.read.parquet(folder)
        # half of the URLs hide their suffix, so that the trees also learn to judge by wording alone
        hidden = F.when(F.pmod(F.xxhash64("__url", F.lit(seed)), F.lit(2)) == 0, overall).otherwise(share)
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed).fit(with_features(sample, hidden).select("features", "label"))
        judged = trees.transform(with_features(urls, share))
        leaning = F.get(vector_to_array("probability"), 1)
        judged = judged.withColumn("score", F.when(F.col("rule").isNull(), leaning))
        other = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(id_col, "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"), "score")
