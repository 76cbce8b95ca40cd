"""Lexicon for the abuse grammar: a few English seed words, plus insults learned from labelled documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmart.llm import grammar
from stationmart.llm.documents import materialize_with_shuffle_cleanup
from stationmart.sources.scratch import release

# Maps a term to its word class and weight. Terms with a trailing space are whole words; all others are stems.
Lexicon = dict[str, tuple[int, float]]

STEM_LENGTHS = range(3, 8)
MAX_LEARNED_TERMS = 20_000
# Thresholds for learned terms: fraction of occurrences in toxic documents, and log-likelihood ratio vs. the base rate.
MIN_PRECISION = 0.8
MIN_EVIDENCE = 10.0
# A term is dominated by another of the same type (word or stem) with over this many times its toxic occurrences.
DOMINANCE_RATIO = 4

# Common English words by word class. Tokenization splits on apostrophes, so "isn't" yields "t".
_SEED_WORDS = {
    grammar.INSULT: """asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile
        jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless""",
    grammar.INTENSIFIER: "absolute bloody complete damn fucking really total totally utter very",
    grammar.INTENT: "deserve deserves going gonna ll shall should wanna want will",
    grammar.VIOLENCE: "beat destroy die hurt kill murder punch shoot stab strangle",
    grammar.TARGET: "you your yours yourself yourselves",
    grammar.NEGATION: "cannot hardly neither never no nobody nor not t",
    grammar.REPORT: "alleged called claimed claims quoted replied reported said says shouted told writes wrote",
    grammar.QUOTE: '"',
}
SEED_LEXICON: Lexicon = {
    f"{word} ": (symbol, 1.0)
    for symbol, words in _SEED_WORDS.items()
    for word in words.split()
}


def learn_insult_lexicon(examples: DataFrame) -> Lexicon:
    """Learn words and stems that predict toxicity from `examples` (`text`, `toxic`), weighted by precision.

    Near-duplicates are collapsed by MinHash into one group (`witness`), and a term must occur in at least two toxic
    groups. A stem counts once per distinct word that extends it in a group. A term is dropped if it always co-occurs
    with a much more frequent one, which filters out rare, harmless words from heavily duplicated toxic texts.
    A stem is also dropped if one longer term accounts for most of its occurrences; otherwise "worthless" would
    cause "world" to match as an insult.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    shingles = F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, 5)))
    deduplicated = (
        examples.select("toxic", words.alias("words"))
        .groupBy("toxic", F.array_min(shingles).alias("witness"))
        .agg(F.max(F.array_distinct("words")).alias("words"))
    )
    deduplicated = materialize_with_shuffle_cleanup(deduplicated, "witnesses")
    base_rate = deduplicated.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return {}

    terms = F.flatten(F.transform("words", _candidate_terms))
    occurrences = deduplicated.select(
        "toxic", "witness", F.explode_outer(terms).alias("term")
    ).dropna()
    n = F.col("n")
    precision = F.col("n_toxic") / F.col("n")
    evidence = n * (
        _kl_divergence_term(precision, base_rate)
        + _kl_divergence_term(1 - precision, 1 - base_rate)
    )
    toxic_group_id = F.when(F.col("toxic") == 1, F.col("witness"))
    candidates = (
        occurrences.groupBy("term")
        .agg(
            F.count("*").alias("n"),
            F.sum("toxic").alias("n_toxic"),
            (F.min(toxic_group_id) < F.max(toxic_group_id)).alias("corroborated"),
        )
        .filter(
            F.col("corroborated")
            & (precision >= max(MIN_PRECISION, base_rate))
            & (evidence >= MIN_EVIDENCE)
        )
        .orderBy(F.desc("n_toxic"), "term")
        .limit(MAX_LEARNED_TERMS)
    )
    toxic_matches = occurrences.filter("toxic = 1").join(
        F.broadcast(candidates), "term"
    )
    term_type_window = Window.partitionBy("witness", F.col("term").endswith(" "))
    toxic_matches = toxic_matches.withColumn(
        "best", F.max("n_toxic").over(term_type_window)
    )
    non_dominated = toxic_matches.filter(
        DOMINANCE_RATIO * F.col("n_toxic") >= F.col("best")
    ).select(*candidates.columns)
    stats = {row.term: row for row in non_dominated.distinct().collect()}
    release(deduplicated)

    stems = (
        (term[:length], row)
        for term, row in stats.items()
        for length in range(len(term))
    )
    redundant = {
        stem
        for stem, row in stems
        if stem in stats and 4 * row.n_toxic >= 3 * stats[stem].n_toxic
    }
    return {
        term: (grammar.INSULT, stats[term].n_toxic / (stats[term].n + 2))
        for term in sorted(stats.keys() - redundant)
    }


def _candidate_terms(word: Column) -> Column:
    stems = (
        F.when(F.length(word) > length, F.substring(word, 1, length))
        for length in STEM_LENGTHS
    )
    return F.array(F.concat(word, F.lit(" ")), *stems)


def _kl_divergence_term(observed: Column, expected: float) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
