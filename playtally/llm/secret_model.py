"""Character-level Markov chains that tell secrets from ordinary identifiers by likelihood ratio."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    coalesce,
    col,
    concat_ws,
    date_add,
    explode,
    get,
    initcap,
    instr,
    left,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    unhex,
    when,
)

from playtally.llm.expressions import nested_literal, let, sanitize_text
from playtally.llm.selection import bounded_sample

ALPHABET = string.ascii_letters + string.digits + "+/_-="

# A state is a character's 1-based index in the alphabet. State 0 is the start or any other character.
STATES = len(ALPHABET) + 1

# Uniform smoothing weight, so a single rare bigram cannot decide the classification.
SMOOTHING = 0.05

# Common source code words, used to generate identifiers independently of the corpus.
CODE_WORDS = """
    abstract access account adapter add address application array async attribute backup base batch
    block buffer build cache callback change check child class client close column command config
    connection content context controller copy count create current data default delete description
    directory display document download element empty engine error event exception execute export
    factory field file filter find first format frame function get global group handler hash header
    height image index input instance item job json key label layout length library limit list load
    local lock manager map max message method model module name network next node number object
    offset option output package page parent parse path pixel policy project property provider proxy
    public query queue read request resource response result row search server service session set
    size source start state status stream string system table target task text thread time type
    update user value version view widget width window worker write zone
""".split()

# Score long strings in chunks to avoid materializing all their characters in one array.
_CHUNK_PATTERN = "(?s).{1,4096}"


@dataclass(frozen=True)
class SecretModel:
    """log P(next | state, random) - log P(next | state, ordinary), flattened in row-major order."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a string's log-likelihood ratio in nats. Positive means more likely random."""
        log_ratios = nested_literal(self.log_ratios, "array<double>")

        def add_chunk_score(running_score: Column, chunk: Column) -> Column:
            transitions = _transitions(chunk)
            return aggregate(
                transitions, running_score, lambda acc, idx: acc + get(log_ratios, idx)
            )

        return aggregate(
            regexp_extract_all(token, lit(_CHUNK_PATTERN), 0), lit(0.0), add_chunk_score
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains to labelled strings (`text`, `is_secret`).

    Transitions are counted in Spark, and at most 2 x `STATES` x `STATES` counts are collected to
    the driver. Rows containing nulls are ignored, and a chain with no samples is uniform.
    """
    transitions = samples.select(
        "is_secret", explode(_transitions(col("text"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_secret, transition, count in (
        transitions.dropna().groupBy("is_secret", "step").count().collect()
    ):
        counts[bool(is_secret)][transition] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return SecretModel(
        tuple(
            round(math.log(p_random / p_ordinary), 3)
            for p_random, p_ordinary in prob_pairs
        )
    )


def generate_training_samples(
    docs: DataFrame, size: int = 2_000, phrases_per_doc: int = 8
) -> DataFrame:
    """Generate synthetic training samples for a corpus without hand-labelled data.

    Positives are `size` digests in each common key encoding. Negatives are `size` phrases of
    `CODE_WORDS` and up to `phrases_per_doc` three-word phrases from each of at most `size`
    documents, all formatted in common identifier styles, plus fillers such as "----" and "xxxx".
    """
    ids = docs.sparkSession.range(size, numPartitions=1)
    vocabulary = nested_literal(CODE_WORDS, "array<string>")
    word_indices = [
        pmod(F.hash("id", lit(position)), lit(len(CODE_WORDS))) for position in range(3)
    ]
    code_phrases = ids.select(
        concat_ws(" ", *(get(vocabulary, idx) for idx in word_indices))
    )

    trigrams = regexp_extract_all("text", lit(r"(?<!\S)(?:\p{L}{2,30} ){3}"), 0)
    shuffled = sort_array(
        transform(trigrams, lambda x: struct(F.hash(x), x.alias("words")))
    )
    corpus_phrases = (
        bounded_sample(docs.select("doc_id", sanitize_text().alias("text")), size)
        .select(explode(F.slice(shuffled["words"], 1, phrases_per_doc)).alias("words"))
        .select(trim(regexp_replace("words", "[^A-Za-z ]", "")))
    )
    phrases = code_phrases.union(corpus_phrases).toDF("phrase")
    identifiers = phrases.select(
        explode(_identifier_variants(col("phrase"))), lit(False)
    )
    secrets = ids.select(explode(_keys(col("id").cast("string"))), lit(True))
    filler = repeat(substring(lit(ALPHABET), col("id") % len(ALPHABET) + 1, 1), 16)
    fillers = ids.select(filler, lit(False))
    return identifiers.union(fillers).union(secrets).toDF("text", "is_secret")


def _identifier_variants(phrase: Column) -> Column:
    lower, upper = F.lower(phrase), F.upper(phrase)
    bucket = pmod(F.hash(phrase), lit(10_000))
    date_suffix = date_add(lit("2000-01-01").cast("date"), bucket).cast("string")
    suffixed = when(
        bucket % 8 == 0, concat_ws("-", translate(lower, " ", "-"), date_suffix)
    )
    suffixed = suffixed.when(
        bucket % 8 == 1, concat_ws("_", translate(lower, " ", "_"), bucket)
    )
    return array(
        translate(phrase, " ", ""),
        translate(initcap(phrase), " ", ""),
        translate(upper, " ", "_"),
        *(translate(lower, " ", separator) for separator in "_-/"),
        suffixed,
    )


def _keys(seed: Column) -> Column:
    digest = sha2(seed, 256)
    encoded = base64(unhex(digest))
    alphanumeric = translate(encoded, "+/=", "")
    return array(
        left(digest, lit(32)),
        F.upper(right(digest, lit(16))),
        encoded,
        translate(encoded, "+/=", "-_"),
        reverse(alphanumeric),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def _transitions(token: Column) -> Column:
    """Return each character's transition index: previous state x `STATES` + current state."""

    def encode_transitions(states: Column) -> Column:
        return transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * STATES + state,
        )

    return let(
        transform(split(token, ""), lambda char: instr(lit(ALPHABET), char)),
        encode_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    probabilities = []
    for state in range(STATES):
        row = [counts[state * STATES + next_state] for next_state in range(STATES)]
        total = sum(row)
        frequencies = [count / total if total else 1 / STATES for count in row]
        probabilities += [
            (1 - SMOOTHING) * freq + SMOOTHING / STATES for freq in frequencies
        ]
    return probabilities
