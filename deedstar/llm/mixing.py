"""Mixing documents to target shares of domains, with soft membership.

A classifier learned from labelled texts estimates how far each document
belongs to every domain.  A document then gets a rate, how often it is to be
used, such that the expected tokens of each domain meet their target.  The
rates are found by projected gradient descent on the squared misses: a step
lowers a document's rate by the misses of its own domains, and rates below zero
are set to zero.  A step needs one number per domain, summed over all
documents, so each iteration is one small aggregation.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedstar.llm.texts import labelled_sample
from deedstar.session import reliable_checkpoint

# Labelled rows and characters that training reads at most.
SAMPLE_ROWS = 5_000
SAMPLE_CHARS = 25_000_000
FEATURES = 1 << 12
TOLERANCE = 1e-4
# Steps between written rates.  The fit also ends if that many steps no longer
# lower the misses by this share: the targets then cannot be met.
STEPS_AT_ONCE = 20
LEAST_GAIN = 1e-3


@dataclass
class DomainClassifier:
    domains: list[str]
    model: PipelineModel | None

    def memberships(self, docs: DataFrame) -> DataFrame:
        """One row per document: ``doc_id``, ``n_tokens`` (words) and ``posterior``, one share per domain."""
        texts = docs.select("doc_id", F.trim(F.coalesce("text", F.lit(""))).alias("text"))
        words = F.when(F.col("text") == "", 0).otherwise(F.size("words")).cast("long").alias("n_tokens")
        if self.model is None:
            split = Tokenizer(inputCol="text", outputCol="words").transform(texts)
            return split.select("doc_id", words, F.array(F.lit(1.0)).alias("posterior"))
        return self.model.transform(texts).select("doc_id", words, vector_to_array("probability").alias("posterior"))


def train_domains(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Learn domains from a bounded sample of ``docs`` with ``labels`` (doc_id, domain).

    With one known domain every document belongs to it; without any, training fails.
    """
    sample = labelled_sample(docs, labels.where(F.col("domain").isNotNull()), SAMPLE_ROWS, SAMPLE_CHARS)
    sample = sample.withColumn("text", F.trim(F.coalesce("text", F.lit(""))))
    index = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(sample)
    if not index.labels:
        raise ValueError("no document has a domain label")
    if len(index.labels) == 1:
        return DomainClassifier(list(index.labels), None)
    features = [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    classifier = LogisticRegression(maxIter=30, regParam=1e-4)
    model = Pipeline(stages=[*features, classifier]).fit(index.transform(sample))
    return DomainClassifier(list(index.labels), model)


def _lowered(rate: Column, step: list[float]) -> Column:
    """A rate after one projected gradient step; ``step`` has one number per domain."""
    moves = [F.get("posterior", F.lit(k)) * F.lit(x) for k, x in enumerate(step)]
    return F.greatest(F.lit(0.0), rate - sum(moves[1:], moves[0]))


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float], total_tokens: float | None = None
                 ) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``posterior`` and its ``rate``.

    ``weights`` gives each domain's share of the mix; domains without a weight
    share what is left of 1 in proportion to their tokens.  ``total_tokens``
    is the size of the mix.  By default it is the smallest at which no domain
    has to be cut, so that no document is left out.  Empty texts have no
    influence and get the rate that their domains get.  If no rates meet the
    targets, those with the smallest squared misses are returned, with a warning.
    """
    classifier = train_domains(docs, labels)
    soft = reliable_checkpoint(classifier.memberships(docs))
    count = len(classifier.domains)
    tokens = F.col("n_tokens").cast("double")

    def expected(rate: Column) -> list[float]:
        sums = [F.sum(rate * tokens * F.get("posterior", F.lit(k))).alias(str(k)) for k in range(count)]
        return [x or 0.0 for x in soft.agg(*sums).first()]

    present = expected(F.lit(1.0))
    unknown = set(weights) - set(classifier.domains)
    if unknown:
        raise ValueError(f"no document is labelled with the domains {sorted(unknown)}")
    left = [i for i, d in enumerate(classifier.domains) if d not in weights]
    rest = max(0.0, 1.0 - sum(weights.values()))
    left_tokens = sum(present[i] for i in left) or 1.0
    share = [weights.get(d, rest * present[i] / left_tokens) for i, d in enumerate(classifier.domains)]
    share = [s / (sum(share) or 1.0) for s in share]
    total = total_tokens or max([p / s for p, s in zip(present, share) if s > 0], default=0.0)

    rate, steps, earlier = F.lit(1.0), 0, float("inf")
    while True:
        misses = [n - total * s for n, s in zip(expected(rate), share)]
        if max(map(abs, misses), default=0.0) <= TOLERANCE * total:
            break
        if steps and steps % STEPS_AT_ONCE == 0:
            size = math.hypot(*misses)
            if size > (1 - LEAST_GAIN) * earlier:
                by_domain = {d: round(m) for d, m in zip(classifier.domains, misses)}
                warnings.warn(f"no rates meet the targets; tokens above or below them: {by_domain}", stacklevel=2)
                break
            earlier = size
            soft, rate = reliable_checkpoint(soft.withColumn("rate", rate)), F.col("rate")
        # A domain's own tokens bound the curvature of its miss.
        rate = _lowered(rate, [m / p if p else 0.0 for m, p in zip(misses, present)])
        steps += 1
    return soft.withColumn("rate", rate)


def mixed_documents(docs: DataFrame, rates: DataFrame, min_copies: int = 0) -> DataFrame:
    """``docs`` with every row repeated as often as its rate asks for, and ``min_copies`` times at least.

    The fraction of a rate is rounded up or down by a hash of the id, so that
    the expected number of copies equals the rate.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000)) / F.lit(1_000_000)
    copies = rates.groupBy("doc_id").agg(F.first("rate").alias("_rate")).select(
        F.col("doc_id").alias("_id"), F.greatest(F.floor(F.col("_rate") + chance), F.lit(min_copies)).cast("int").alias("_copies")
    )
    joined = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).where(F.col("_copies") > 0)
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")
