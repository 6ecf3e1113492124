"""Bayesian language identification for web pages, using their text, markup, URL and other pages on the same host."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    pmod,
    regexp_extract,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattloom.llm.arrays import offsets_to_parent_indices, split_batches, utf8_bytes
from wattloom.llm.frames import (
    skew_safe_join,
    staging,
    materialize,
    make_text_udf,
    text_or_empty,
)
from wattloom.llm.html_blocks import IN_FURNITURE, page_blocks

TRIGRAM_BITS = 16
MAX_LANGUAGES = 256
UNDETERMINED = "und"

# Each byte appears in three trigrams, so their log-likelihoods are scaled by a third.
TEXT_WEIGHT = 1 / 3
# Pseudo-count, in pages, used to smooth a suffix, domain or host towards its parent level.
SMOOTHING_PAGES = 5.0
# Prior accuracy of the language declared in the markup, and the strength of that prior in pages.
MARKUP_ACCURACY, MARKUP_PRIOR_PAGES = 0.9, 20.0
HOST_SALT_BUCKETS = 256

# The TLDs in which each language is dominant. Pages observed under a TLD quickly outweigh this prior.
TLDS_BY_LANGUAGE = {
    "de": "de at",
    "en": "uk us au nz ie gov edu",
    "es": "es mx ar cl pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "zh": "cn tw",
}
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta(?=[^<>]*(?:content-language|og:locale["']))[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*[^/?#:.])"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams per language. The last language, "und", has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Fit on the trigram counts of every ``text`` that has a ``lang``. Raises above ``MAX_LANGUAGES`` languages."""
        labelled = docs.select(
            lower("lang").alias("lang"), text_or_empty("text").alias("text")
        )
        labelled = labelled.where(~col("lang").isin("", UNDETERMINED))
        languages = sorted(
            row.lang
            for row in labelled.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
        n_cells = (len(languages) + 1) << TRIGRAM_BITS

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_cells, np.int64)
            for batch in split_batches(batches):
                language_indices = pc.index_in(
                    batch["lang"], pa.array(languages)
                ).to_numpy()
                text_indices, hashes = _hash_trigrams(batch["text"])
                np.add.at(
                    counts, (language_indices << TRIGRAM_BITS)[text_indices] + hashes, 1
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        cells = (
            labelled.mapInArrow(count_trigrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.bincount(cells[0].to_numpy(), cells[1].to_numpy(), n_cells).reshape(
            len(languages) + 1, -1
        )
        probs = (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)
        # Use a common probability floor so that foreign words do not favour the language with the least training text.
        return cls(
            (*languages, UNDETERMINED),
            np.log(0.99 * probs + 0.01 / probs.shape[1]).astype(np.float32),
        )

    def log_likelihoods(self, text: str | Column) -> Column:
        """Return an array of the full text's log-likelihood per language, all 0 for null or empty text."""

        def score_texts(texts: pa.Array) -> pa.Array:
            text_indices, hashes = _hash_trigrams(texts)
            sums = np.column_stack(
                [
                    np.bincount(text_indices, row[hashes], len(texts))
                    for row in self.log_probabilities
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * sums.shape[1],
                TEXT_WEIGHT * sums.reshape(-1),
            )

        return make_text_udf(score_texts, "array<double>")(text)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every byte trigram, after lowercasing and padding both ends with a space."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = data.astype(np.uint32)
    text_indices = offsets_to_parent_indices(offsets)
    hashes = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * 0x9E3779B1) >> (
        32 - TRIGRAM_BITS
    )
    in_same_text = text_indices[:-2] == text_indices[2:]
    return text_indices[2:][in_same_text], hashes[in_same_text]


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's ``page_id``, ``url``, most likely ``lang`` and its posterior as ``confidence``.

    ``text_lang`` and ``declared_lang`` come from the text alone and the markup alone. The posterior is the product of

    - the likelihood of the page's text, excluding boilerplate such as menus and adverts;
    - the likelihood of its declared language, estimated from what pages in each language declare, so that a template's
      default carries little weight;
    - a prior from the *other* pages on its host, smoothed towards its domain, its TLD and then the whole corpus.

    Missing text, markup or URL contributes no evidence; if all are missing, the corpus prior applies. Text that
    matches no known language is labelled "und". Ties are broken alphabetically. Long pages are not truncated.
    Duplicate rows and null ids are kept, other columns are ignored, and empty input returns an empty result.
    """
    html = text_or_empty("html")
    declared = coalesce(
        *[
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        ]
    )
    evidence = pages.select(
        "page_id",
        "url",
        regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host"),
        pmod(xxhash64("page_id"), HOST_SALT_BUCKETS).alias("salt"),
        lower(declared).alias("declared_lang"),
        model.log_likelihoods(make_text_udf(_prose, "string")("html")).alias("by_text"),
    )
    with staging(pages.sparkSession) as stage:
        evidence = stage(_with_softmax(evidence, "by_text", "vote")).rows
        corpus_prior, markup_log_likelihoods = _estimate_corpus_statistics(
            evidence, model.languages
        )
        salted_votes = stage(
            _sum_votes(evidence, ["host", "salt"], "vote", len(corpus_prior))
        ).rows
        df = evidence.join(
            _aggregate_host_votes(salted_votes, len(corpus_prior)), ["host", "salt"]
        )

        prior = when(col("host") == "", lit(corpus_prior)).otherwise(
            _compute_url_prior(corpus_prior, model.languages)
        )
        log_prior = zip_with(
            prior,
            markup_log_likelihoods,
            lambda url_prob, markup_score: log(url_prob) + markup_score,
        )
        df = df.withColumn(
            "fused",
            zip_with(
                "by_text",
                log_prior,
                lambda text_score, prior_score: text_score + prior_score,
            ),
        )
        result = _with_softmax(df, "fused", "posterior").select(
            "page_id",
            "url",
            _most_likely_language("posterior", model.languages).alias("lang"),
            array_max("posterior").alias("confidence"),
            when(
                array_min("by_text") < 0,
                _most_likely_language("by_text", model.languages),
            ).alias("text_lang"),
            "declared_lang",
        )
        return materialize(result).rows


def _prose(pages: pa.Array) -> pa.Array:
    """Extract each page's non-boilerplate text, falling back to all its text if every block is boilerplate."""
    texts = []
    for blocks in map(page_blocks, pages.to_pylist()):
        content_blocks = [
            block for block in blocks if not block.path & IN_FURNITURE
        ] or blocks
        texts.append("\n".join([block.text for block in content_blocks]))
    return pa.array(texts, pa.string())


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    df = df.withColumn("scale", array_max(logits_col))
    df = df.withColumn(
        output_col, transform(logits_col, lambda logit: exp(logit - col("scale")))
    )
    df = df.withColumn("scale", _array_sum(col(output_col)))
    return df.withColumn(
        output_col, transform(output_col, lambda exp_logit: exp_logit / col("scale"))
    ).drop("scale")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _most_likely_language(scores_col: str, languages: tuple[str, ...]) -> Column:
    return element_at(
        lit(list(languages)),
        array_position(scores_col, array_max(scores_col)).cast("int"),
    )


def _sum_votes(
    df: DataFrame, keys: list[str | Column], output_col: str, n_languages: int
) -> DataFrame:
    """Sum the ``vote`` arrays element-wise within each group."""
    return df.groupBy(*keys).agg(
        array(*[F.sum(col("vote")[k]) for k in range(n_languages)]).alias(output_col)
    )


def _estimate_corpus_statistics(
    evidence: DataFrame, languages: tuple[str, ...]
) -> tuple[list[float], Column]:
    """Return the corpus-wide language prior and a column of log-likelihoods for each row's declared language.

    Collects one row per declared language to the driver. Declared languages unknown to the model count as "und".
    """
    n = len(languages)
    position = array_position(lit(list(languages)), col("declared_lang"))
    declared_index = coalesce(
        when(position == 0, n).otherwise(position) - 1, lit(n)
    ).cast("int")
    votes = np.zeros((n + 1, n))
    for row in _sum_votes(
        evidence, [declared_index.alias("declared")], "votes", n
    ).collect():
        votes[row.declared] = row.votes
    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + n)
    prior_confusion = MARKUP_ACCURACY * np.eye(n) + (1 - MARKUP_ACCURACY) / n
    confusion = votes[:n] + MARKUP_PRIOR_PAGES * prior_confusion
    log_likelihoods = [*np.log(confusion / confusion.sum(axis=0)).tolist(), [0.0] * n]
    return corpus_prior.tolist(), get(array(*map(lit, log_likelihoods)), declared_index)


def _host_suffix(n_labels: int) -> Column:
    return substring_index("host", ".", -n_labels)


def _aggregate_host_votes(salted_votes: DataFrame, n_languages: int) -> DataFrame:
    """Return the host, domain and suffix vote totals for each (host, salt) pair that has pages."""
    has_public_second_level = col("host").rlike(
        r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
    )
    domain = when(has_public_second_level, _host_suffix(3)).otherwise(_host_suffix(2))
    hosts = _sum_votes(salted_votes, ["host"], "vote", n_languages).withColumns(
        {"suffix": _host_suffix(1), "domain": domain}
    )
    votes = hosts.withColumnRenamed("vote", "host_votes")
    for level in ("suffix", "domain"):
        votes = skew_safe_join(
            votes, _sum_votes(hosts, [level], f"{level}_votes", n_languages), level
        )
    return salted_votes.select("host", "salt").join(votes, "host")


def _compute_url_prior(corpus_prior: list[float], languages: tuple[str, ...]) -> Column:
    """Refine the corpus prior with suffix, domain and then host votes, excluding the page's own vote."""
    prior = lit(corpus_prior)
    for language_index, language in enumerate(languages):
        if language in TLDS_BY_LANGUAGE:
            tld_prior = [
                (prob + (i == language_index)) / 2
                for i, prob in enumerate(corpus_prior)
            ]
            prior = when(
                col("suffix").isin(TLDS_BY_LANGUAGE[language].split()), lit(tld_prior)
            ).otherwise(prior)
    for level in ("suffix", "domain", "host"):
        other_votes = zip_with(
            f"{level}_votes",
            "vote",
            lambda votes, page_vote: greatest(votes - page_vote, lit(0.0)),
        )
        total_weight = _array_sum(col(f"{level}_votes")) - 1 + SMOOTHING_PAGES
        smoothed = zip_with(
            other_votes,
            prior,
            lambda votes, parent_prob: votes + SMOOTHING_PAGES * parent_prob,
        )
        prior = zip_with(
            smoothed,
            array_repeat(total_weight, len(languages)),
            lambda votes, total: votes / total,
        )
    return prior
