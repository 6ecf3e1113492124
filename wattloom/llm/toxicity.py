"""Toxicity scoring of clauses matched by a weighted pattern grammar, with a learned lexicon and feature weights."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    left,
    lit,
)

from wattloom.llm.abuse_grammar import (
    FEATURES,
    PRIOR_WEIGHTS,
    SEED_INSULTS,
    STEM_LENGTHS,
    Clauses,
    Lexicon,
    tokenize_clauses,
    compose_grammar,
)
from wattloom.llm.arrays import (
    run_start_mask,
    combine_hashes,
    offsets_to_parent_indices,
    split_batches,
)
from wattloom.llm.frames import (
    StageFn,
    hash_sample,
    broadcast_if_small,
    staging,
    make_text_udf,
    text_or_empty,
)
from wattloom.llm.learning import Adam, sigmoid

MAX_LEXICON_ENTRIES = 50_000
# Prior odds of being an insult: 1:5,000 for an arbitrary word and 9:1 for a seed word.
PRIOR_ODDS, SEED_ODDS = 2e-4, 9.0
# Beta priors on the fraction of a word's contexts that occur in toxic documents. The prior for benign words is
# centred on the overall fraction, with enough variance to allow for differences in topic and language.
INSULT_SHARE, INNOCENT_STRENGTH = (9.0, 1.0), 20.0
# Prior means of the coefficients for ``_build_calibration_features``, followed by the prior standard deviations
# of those coefficients and of the grammar weights.
PRIOR_CALIBRATION = (-3.5, 3.0, 1.0, -0.5)
CALIBRATION_SPREAD, PRICE_SPREAD = 2.0, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    prices: tuple[float, ...]
    calibration: tuple[float, ...]

    def score(self, text: str | Column) -> Column:
        """Return the probability that each text is toxic. The score depends only on the text.

        A clause's score is the weighted sum of the features on its grammar path, floored at 0. Null and empty texts
        get the low score of a text without matches. Texts are never truncated, and identical texts get identical
        scores.
        """
        grammar = compose_grammar()
        weights = np.array(self.prices)
        calibration = np.array(self.calibration)

        def score_batch(texts: pa.Array) -> pa.Array:
            clauses = self.lexicon.match(texts, grammar)
            return pa.array(
                sigmoid(
                    (
                        _build_calibration_features(
                            clauses, _score_clauses(clauses, weights)
                        )
                        * calibration
                    ).sum(axis=1)
                )
            )

        return make_text_udf(score_batch, "double")(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter to rows whose toxicity score is below the threshold, preserving all columns."""
    return docs.where(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Learn a lexicon of insults and stems from ``labels.toxic``, then fit the grammar weights and calibration.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Null labels and ids are
    ignored, and an id with several labels is toxic if any of them is true. Other columns are ignored. Without
    labels the result is the seed lexicon with the prior weights.
    """
    labelled = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    with staging(docs.sparkSession) as stage:
        texts = docs.select("doc_id", text_or_empty("text").alias("text"))
        sampled_labels = stage(hash_sample(labelled, max_examples))
        examples = stage(
            texts.join(broadcast_if_small(sampled_labels), "doc_id")
            .select("text", "toxic")
            .distinct()
        ).rows
        lexicon = _learn_lexicon(examples, stage)
        return ToxicityModel(
            lexicon, *_fit_weights(*_collect_clause_features(examples, lexicon))
        )


def _count_word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract word contexts. A context is a word and its two neighbours, so duplicate texts and lines add no new ones.

    Contexts in toxic texts are emitted individually, with a hash of their text. Contexts in clean texts are far
    more numerous, so they are pre-aggregated into counts.
    """
    for batch in split_batches(batches):
        tokens = tokenize_clauses(batch["text"])
        token_hashes = tokens.names()
        text_indices = offsets_to_parent_indices(tokens.offsets)
        context_hashes = combine_hashes(
            combine_hashes(np.roll(token_hashes, 1), token_hashes),
            np.roll(token_hashes, -1),
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        clean_indices = np.flatnonzero(~is_toxic)
        toxic_indices = np.flatnonzero(is_toxic)
        dedup_keys = combine_hashes(
            context_hashes[clean_indices], text_indices[clean_indices].astype(np.uint64)
        )
        order = np.argsort(dedup_keys)
        clean_counts = np.bincount(
            tokens.codes[clean_indices[order[run_start_mask(dedup_keys[order])]]]
        )
        clean_codes = np.flatnonzero(clean_counts)
        text_hashes = np.add.reduceat(token_hashes, tokens.offsets[:-1])[
            text_indices[toxic_indices]
        ]
        null_padding = pa.nulls(len(clean_codes), pa.int64())
        yield pa.record_batch(
            {
                "word": tokens.vocabulary.take(
                    np.append(clean_codes, tokens.codes[toxic_indices])
                ),
                "clean": np.append(
                    clean_counts[clean_codes], np.zeros_like(toxic_indices)
                ),
                "use": pa.concat_arrays(
                    [
                        null_padding,
                        pa.array(context_hashes[toxic_indices].view(np.int64)),
                    ]
                ),
                "text": pa.concat_arrays(
                    [null_padding, pa.array(text_hashes.view(np.int64))]
                ),
            }
        )


def _learn_lexicon(examples: DataFrame, stage: StageFn) -> Lexicon:
    """Find words, and stems with three or more endings, that are significantly overrepresented in toxic texts."""
    contexts = examples.mapInArrow(
        _count_word_contexts, "word string, clean long, use long, text long"
    ).where("word != '.'")
    word_stats = contexts.groupBy("word").agg(
        count_distinct("use").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.min("text").alias("first_text"),
        F.max("text").alias("last_text"),
    )
    word_stats = stage(
        word_stats,
        share="(zeroifnull(sum(toxic)) + 1) / (zeroifnull(sum(toxic + clean)) + 2)",
    )
    stem_stats = (
        word_stats.rows.withColumn("length", explode(lit(list(STEM_LENGTHS))))
        .where("length(word) >= length")
        .groupBy(left("word", "length").alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("first_text").alias("first_text"),
            F.max("last_text").alias("last_text"),
            count_if(col("toxic") > 0).alias("endings"),
        )
        .where("endings >= 3")
        .drop("endings")
    )
    entries = word_stats.rows.withColumn("is_stem", lit(False)).unionByName(
        stem_stats.withColumn("is_stem", lit(True))
    )
    is_seed = col("word").isin(SEED_INSULTS) & ~col("is_stem")
    candidates = (
        entries.where(
            is_seed
            | expr("toxic >= 3 AND toxic >= 2 * clean AND first_text < last_text")
        )
        .orderBy(is_seed.desc(), expr("toxic / (clean + 1)").desc(), "word", "is_stem")
        .limit(MAX_LEXICON_ENTRIES)
    )
    counts = {(word, False): (0, 0) for word in SEED_INSULTS}
    counts |= {
        (row.word, row.is_stem): (row.toxic, row.clean) for row in candidates.collect()
    }

    lexicon = Lexicon({}, {})
    benign_prior = INNOCENT_STRENGTH * word_stats.figures[
        "share"
    ], INNOCENT_STRENGTH * (1 - word_stats.figures["share"])
    for (word, is_stem), entry_counts in _drop_redundant_stems(counts).items():
        odds = SEED_ODDS if not is_stem and word in SEED_INSULTS else PRIOR_ODDS
        posterior = sigmoid(
            math.log(odds)
            + _log_marginal_likelihood(*entry_counts, *INSULT_SHARE)
            - _log_marginal_likelihood(*entry_counts, *benign_prior)
        )
        if posterior > 0.1:
            (lexicon.stems if is_stem else lexicon.words)[word] = float(
                posterior * (entry_counts[0] + 1) / (sum(entry_counts) + 1)
            )
    return lexicon


def _drop_redundant_stems(
    counts: dict[tuple[str, bool], tuple[int, int]],
) -> dict[tuple[str, bool], tuple[int, int]]:
    """Drop a stem if one word or longer stem covers nearly all its toxic contexts; it would only add false positives."""
    redundant_stems = {
        stem
        for (word, is_stem), (toxic_count, _) in counts.items()
        for stem in [(word[:length], True) for length in STEM_LENGTHS]
        if stem != (word, is_stem)
        and stem in counts
        and toxic_count >= 0.9 * counts[stem][0]
    }
    return {
        entry: entry_counts
        for entry, entry_counts in counts.items()
        if entry not in redundant_stems
    }


def _log_marginal_likelihood(
    toxic_count: int, clean_count: int, a: float, b: float
) -> float:
    """Return the log marginal likelihood of the observed contexts under a Beta(a, b) prior on the toxic fraction."""

    def log_beta(x: float, y: float) -> float:
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)

    return log_beta(a + toxic_count, b + clean_count) - log_beta(a, b)


def _collect_clause_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[Clauses, np.ndarray]:
    """Collect the features of matched clauses and the example labels to the driver. No text is collected."""
    grammar = compose_grammar()

    def extract_features(texts: pa.Array) -> pa.Array:
        clauses = lexicon.match(texts, grammar)
        offsets = np.searchsorted(clauses.text, np.arange(len(texts) + 1)) * len(
            FEATURES
        )
        features = pa.ListArray.from_arrays(offsets, clauses.features.reshape(-1))
        return pa.StructArray.from_arrays(
            [features, clauses.text_lengths], ["features", "length"]
        )

    matched = make_text_udf(extract_features, "features array<double>, length long")(
        "text"
    )
    table = (
        examples.select("toxic", matched.alias("matched"))
        .select("toxic", "matched.*")
        .toArrow()
    )
    rows = sorted(zip(*[column.to_pylist() for column in table.columns]))
    clauses = Clauses(
        np.repeat(
            np.arange(len(rows)),
            [len(features) // len(FEATURES) for _, features, _ in rows],
        ),
        np.array([value for _, features, _ in rows for value in features]).reshape(
            -1, len(FEATURES)
        ),
        np.array([length for _, _, length in rows]),
    )
    return clauses, np.array([label for label, _, _ in rows], float)


def _score_clauses(clauses: Clauses, weights: np.ndarray) -> np.ndarray:
    return np.maximum((clauses.features * weights).sum(axis=1), 0)


def _build_calibration_features(clauses: Clauses, scores: np.ndarray) -> np.ndarray:
    """Build one row per text: an intercept, and log1p of the total clause score, max clause score and scaled length."""
    n_texts = len(clauses.text_lengths)
    max_scores = np.zeros(n_texts)
    np.maximum.at(max_scores, clauses.text, scores)
    total_scores = np.bincount(clauses.text, scores, n_texts)
    return np.column_stack(
        [
            np.ones(n_texts),
            *np.log1p([total_scores, max_scores, clauses.text_lengths / 100]),
        ]
    )


def _fit_weights(
    clauses: Clauses, labels: np.ndarray, steps: int = 400
) -> tuple[tuple, tuple]:
    """Compute MAP estimates of the grammar weights and calibration under logistic loss and normal priors."""
    prior_weights = np.array(list(PRIOR_WEIGHTS.values()))
    prior_calibration = np.array(PRIOR_CALIBRATION)
    weights = prior_weights.copy()
    calibration = prior_calibration.copy()
    optimiser = Adam([weights, calibration], rate=0.1)
    for step in range(steps):
        scores = _score_clauses(clauses, weights)
        calibration_features = _build_calibration_features(clauses, scores)
        errors = sigmoid(calibration_features @ calibration) - labels
        _, log_total, log_max, _ = calibration_features[clauses.text].T
        slopes = calibration[1] * np.exp(-log_total) + calibration[2] * np.exp(
            -log_max
        ) * (np.log1p(scores) >= log_max)
        weight_gradient = (
            errors[clauses.text] * slopes * (scores > 0)
        ) @ clauses.features
        gradients = [
            weight_gradient + (weights - prior_weights) / PRICE_SPREAD**2,
            errors @ calibration_features
            + (calibration - prior_calibration) / CALIBRATION_SPREAD**2,
        ]
        optimiser.step(gradients, 1 - step / steps)
    return tuple(weights.tolist()), tuple(calibration.tolist())
