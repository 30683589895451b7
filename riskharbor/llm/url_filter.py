"""URL filter: fixed rules first, then character models of accepted and rejected URLs.

Each URL that a rule decides is an example for one of two character models.
A model gives the probability of a character after the two before it; where
it has seen little of such a context it leans on the shorter one, down to an
even choice.  A URL without a rule is allowed when the difference of its
log-likelihoods, for a character, reaches a threshold that divides the decided
URLs best.

URLs are read as 40 symbols, so all contexts of both models fit an array of
64,000 numbers, whatever the number of URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskharbor.llm.storage import stored

#: A character's symbol is its place here, from 1; digits count as 0, and all that is missing is symbol 0.
ALPHABET = "0abcdefghijklmnopqrstuvwxyz:/.?#=&-_%~+"
SYMBOLS = len(ALPHABET) + 1
#: Evidence for which a context's shorter form counts.
PRIOR = 4.0
#: Steps of the threshold in log-likelihood for a character, and its limits.
STEP, LIMIT = 0.01, 20.0


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    start = F.instr(text, "://")
    rest = F.when(start > 0, F.substring(text, start + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _symbols(url: Column) -> Column:
    plain = F.regexp_replace(F.translate(F.coalesce(url, F.lit("")), _UPPER, _LOWER), "[0-9]", "0")
    return F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _contexts(symbols: str) -> Column:
    """For each character, the number of its symbol with the two before it; texts begin as if after two slashes."""
    slash = F.lit(ALPHABET.index("/") + 1)
    before = lambda i, n: F.coalesce(F.get(symbols, i - n), slash)
    return F.transform(symbols, lambda c, i: (before(i, 2) * SYMBOLS + before(i, 1)) * SYMBOLS + c)


def _log_ratios(examples: DataFrame) -> DataFrame:
    """One row with an array: log of the accepted by the rejected model's probability, by context number.

    ``examples`` holds ``contexts`` and ``accepted``.
    """
    seen = examples.select("accepted", F.explode("contexts").alias("context")).groupBy("context").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    every = examples.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "context")
    table = every.join(seen, "context", "left").na.fill(0, ["yes", "no"])
    table = table.withColumns({
        "symbol": F.col("context") % SYMBOLS,
        "one": F.floor(F.col("context") / SYMBOLS) % SYMBOLS,
        "two": F.floor(F.col("context") / SYMBOLS),
    })
    ratio = F.lit(0.0)
    for side, sign in (("yes", 1), ("no", -1)):
        even = F.lit(1.0 / SYMBOLS)
        for given in ([], ["one"], ["two"]):  # from no context to the longest
            with_symbol = F.sum(side).over(Window.partitionBy("symbol", *given))
            alone = F.sum(side).over(Window.partitionBy(*given))
            even = (with_symbol + PRIOR * even) / (alone + PRIOR)
        table = table.withColumn(f"p_{side}", even)
        ratio = ratio + sign * F.log(f"p_{side}")
    ordered = F.sort_array(F.collect_list(F.struct("context", ratio.alias("ratio"))))
    return table.agg(ordered.getField("ratio").alias("ratios"))


def _scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add ``score``: mean log ratio of the characters, 0 without any."""
    total = F.aggregate("contexts", F.lit(0.0), lambda total, c: total + F.get("ratios", c.cast("int")))
    with_model = urls.withColumn("ratios", ratios.scalar())
    return with_model.withColumn("score", total / F.greatest(F.size("contexts"), F.lit(1))).drop("ratios", "contexts")


def _threshold(scored: DataFrame) -> DataFrame:
    """One row: the score from which decided URLs are best taken as accepted.

    It has the smallest sum of both error rates; of equal ones, the nearest to
    0.  Without examples of both kinds it is 0.
    """
    step = F.round(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col("score"))) / STEP).cast("long")
    steps = scored.filter("verdict is not null").groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("yes"), F.count_if(F.col("verdict") != "allow").alias("no")
    )
    below, everything = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    missed = F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.nullif(F.sum("yes").over(everything), F.lit(0))
    passed = 1 - F.coalesce(F.sum("no").over(below), F.lit(0)) / F.nullif(F.sum("no").over(everything), F.lit(0))
    errors = steps.select("step", (missed + passed).alias("errors")).filter("errors is not null")
    best = F.min(F.struct("errors", F.abs("step").alias("distance"), "step"))
    return errors.agg(F.coalesce((best.getField("step") - 0.5) * STEP, F.lit(0.0)).alias("threshold"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block the ``url`` of every row of ``pages``.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` (null where none
    fits), ``verdict`` and ``score``.  A null or empty URL has no rule and
    scores 0.  Repeated rows get equal results, an empty table gives none, and
    other columns play no part.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    chosen = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"chosen": chosen, "symbols": _symbols(F.col("url"))})
    # stored, as the models, the threshold and the verdicts all read them
    urls = stored(urls.select("page_id", "url", "host", "path", "chosen.*", "symbols"), "urls")
    urls = urls.withColumn("contexts", _contexts("symbols")).drop("symbols")
    decided = urls.filter("rule is not null").select("contexts", (F.col("verdict") == "allow").alias("accepted"))
    scored = _scored(urls, _log_ratios(decided))
    by_model = F.when(F.col("score") >= _threshold(scored).scalar(), "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("verdict", by_model))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of the ``pages`` table."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet")).drop("url")
