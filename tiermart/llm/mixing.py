"""Mix a corpus to target weights of domains that its documents belong to in part.

A classifier learnt from a labelled table gives every document a probability for each domain.
A rate per document then says how often it should be used, so that the expected tokens of each
domain meet their targets. The rates solve a non-negative least-squares problem by projected
gradient steps. Each step is one sum over all documents; a document's rate follows from its
probabilities and the list of past steps, so no state is stored between them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tiermart.llm.storage import stored

#: Labelled documents per domain that the classifier learns from.
SAMPLE_PER_DOMAIN = 2000
#: Words whose presence speaks most for a domain, per domain.
TELLING_WORDS = 150
#: Standard errors by which a word must be more frequent in a domain than elsewhere to count, and
#: how many times as frequent it must be; the latter keeps out words that only follow text length.
MIN_DEVIATION = 5.0
MIN_LIFT = 3.0
MAX_STEPS = 40
#: The fit ends when no domain misses its target by more than this share of all tokens.
TOLERANCE = 1e-4


def words_of(text: Column) -> Column:
    """Runs of letters and runs of any one other visible character, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|([^\p{L}\s])\1*"), F.lit(0))


def traits(words: Column) -> Column:
    """Distinct words, with ``(repetitive)`` added when they make up less than a third of ``words``."""
    distinct = F.array_distinct(words)
    return F.when(3 * F.size(distinct) < F.size(words), F.array_append(distinct, F.lit("(repetitive)"))).otherwise(distinct)


def learn_domains(docs: DataFrame, labelled: DataFrame, per_domain: int = SAMPLE_PER_DOMAIN) -> dict[str, dict]:
    """Naive Bayes over telling words: for each domain the log score of a text
    without any (``prior``) and what each word adds to it (``evidence``).

    ``labelled`` has doc_id and ``domain``. At most ``per_domain`` documents of each domain are
    used, drawn by a hash of doc_id. Rows with a null teach nothing.
    """
    known = labelled.select("doc_id", "domain").dropna()
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_domain).select("doc_id", "domain")
    # At most per_domain rows for each domain.
    found = stored(docs.join(F.broadcast(sample), "doc_id").select("domain", traits(words_of(F.col("text"))).alias("words")), "domain-sample")
    seen = {r["domain"]: r["n"] for r in found.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {r["domain"]: r["n"] for r in known.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(seen.values())
    counts = found.select("domain", F.explode("words").alias("word")).groupBy("word").pivot("domain", sorted(seen)).count().fillna(0) if seen else None
    model = {d: {"prior": math.log(sizes[d] / sum(sizes.values())), "evidence": {}} for d in sorted(seen)}
    if len(seen) < 2:
        return model
    anywhere = sum((F.col(f"`{d}`") for d in seen), F.lit(0))
    words: dict[str, Row] = {}
    for domain, n in seen.items():
        rest = max(total - n, 1)
        share = (anywhere + 1) / (total + 2)
        deviation = (F.col(f"`{domain}`") / n - (anywhere - F.col(f"`{domain}`")) / rest) / F.sqrt(share * (1 - share) * (1 / n + 1 / rest))
        lift = F.col(f"`{domain}`") / n >= MIN_LIFT * (anywhere - F.col(f"`{domain}`")) / rest
        telling = counts.withColumn("deviation", deviation).where(lift & (F.col("deviation") > MIN_DEVIATION)).orderBy(F.col("deviation").desc(), "word").limit(TELLING_WORDS)
        for row in telling.collect():
            words[row["word"]] = row
    known_total = sum(sizes.values())
    for row in words.values():
        overall = (sum(row[d] / seen[d] * sizes[d] for d in seen) + 0.5) / (known_total + 1)
        for d, m in seen.items():
            share = (row[d] + 0.5) / (m + 1)
            absent = math.log((1 - share) / (1 - overall))
            model[d]["prior"] += absent
            model[d]["evidence"][row["word"]] = math.log(share / overall) - absent
    return model


def domain_posteriors(docs: DataFrame, model: dict[str, dict]) -> DataFrame:
    """doc_id, ``tokens`` (words and punctuation runs) and ``domains``, a probability per domain of
    ``model`` in its order. Equal evidence leaves the priors."""
    rows = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    vocabulary = sorted({w for d in model.values() for w in d["evidence"]})
    telling = F.array_intersect(traits(F.col("words")), F.array(*map(F.lit, vocabulary)).cast("array<string>"))
    rows = rows.select("doc_id", F.size("words").cast("bigint").alias("tokens"), telling.alias("telling"))

    def score(domain: dict) -> Column:
        if not vocabulary:
            return F.lit(domain["prior"])
        evidence = F.create_map(*(F.lit(x) for pair in sorted(domain["evidence"].items()) for x in pair))
        return F.aggregate("telling", F.lit(domain["prior"]), lambda total, word: total + evidence[word])

    scores = [score(d) for d in model.values()]
    rows = rows.select("doc_id", "tokens", F.array(*scores).alias("scores"))
    weights = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    rows = rows.select("doc_id", "tokens", weights.alias("weights"))
    whole = F.aggregate("weights", F.lit(0.0), lambda a, b: a + b)
    return rows.select("doc_id", "tokens", whole.alias("whole"), "weights").select("doc_id", "tokens", F.transform("weights", lambda w: w / F.col("whole")).alias("domains"))


def _rate(steps: list[list[float]]) -> Column:
    """The rate that a document has after ``steps``, from its probabilities."""
    if not steps:
        return F.lit(1.0)

    def move(rate: Column, step: Column) -> Column:
        push = F.aggregate(F.zip_with("domains", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), rate - push)

    return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.lit(1.0), move)


def fit_rates(posteriors: DataFrame, targets: list[float], whole_domain: int | None = None) -> DataFrame:
    """Add ``rate``, how often to use each document, to ``posteriors`` (doc_id, tokens, domains).

    ``targets`` are the wanted shares of all tokens, in the order of ``domains``. The mixed corpus
    has as many tokens as the given one or, with ``whole_domain``, as many as let all
    documents of that domain be used a little more than once. A domain without documents can't
    meet its target; the others keep theirs.
    """
    k = len(targets)

    def totals(rate: Column) -> list[float]:
        weighted = [F.coalesce(F.sum(rate * F.col("tokens") * F.col("domains")[i]), F.lit(0.0)) for i in range(k)]
        return list(posteriors.agg(*(w.alias(f"d{i}") for i, w in enumerate(weighted))).first())

    have = totals(F.lit(1.0))
    size = sum(have)
    if not size:
        return posteriors.withColumn("rate", F.lit(1.0))
    wanted = size if whole_domain is None else 1.1 * have[whole_domain] / targets[whole_domain]
    goal = [wanted * t / sum(targets) for t in targets]
    steps: list[list[float]] = []
    now = have
    while len(steps) < MAX_STEPS and max(abs(n - g) for n, g, h in zip(now, goal, have) if h) > TOLERANCE * size:
        # Dividing by a domain's size lets small domains converge as fast as large ones.
        steps.append([(n - g) / h if h else 0.0 for n, g, h in zip(now, goal, have)])
        now = totals(_rate(steps))
    return posteriors.withColumn("rate", _rate(steps))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], whole_domain: str | None = None, examples: DataFrame | None = None) -> DataFrame:
    """Rates at which the documents of ``docs`` (doc_id, text) meet ``targets`` (share per domain).

    ``labelled`` (doc_id, domain) names the domain of some documents; domains without a target
    have target 0. The texts of the labelled documents are read from ``examples`` (doc_id, text),
    which must be given when ``docs`` lacks some of them, or else from ``docs``. Returns one row per input row: doc_id, tokens, ``domains`` (a map of
    probabilities) and ``rate``. Null and empty texts have no tokens; their rate follows from the
    priors. Without labels every rate is 1.
    """
    model = learn_domains((docs if examples is None else examples).select("doc_id", "text"), labelled)
    if not model:
        return docs.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("tokens"), F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    names = list(model)
    posteriors = stored(domain_posteriors(docs, model), "domain-posteriors")
    shares = [float(targets.get(d, 0.0)) for d in names]
    whole = names.index(whole_domain) if whole_domain in names and targets.get(whole_domain) else None
    rated = fit_rates(posteriors, shares, whole) if sum(shares) else posteriors.withColumn("rate", F.lit(1.0))
    return rated.withColumn("domains", F.map_from_arrays(F.array(*map(F.lit, names)), F.col("domains")))


def taken(doc_id: Column, rate: Column) -> Column:
    """Whether a document is in a selection that uses none twice: always from rate 1 on, else with
    a probability of ``rate``, decided by a hash of its id."""
    return F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1_000_000)) < rate * 1_000_000
