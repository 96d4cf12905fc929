"""Bayesian language identification that combines a page's text with its metadata.

By Bayes' rule, the posterior probability of a language is proportional to the product of
- the likelihood of the text, under a byte trigram model trained on labelled documents;
- the likelihood of the language declared in the markup, estimated from how often such declarations are correct;
- a hierarchical prior from the host's other pages, smoothed towards its domain, public suffix and the whole corpus.
The text likelihood dominates for long texts. The other evidence resolves short, mixed-language and empty ones.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    inline,
    lit,
    lower,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from voltyard.llm.addresses import (
    extract_registered_domain,
    extract_host,
    extract_public_suffix,
)
from voltyard.llm.arrays import to_list_array, rebatch_by_text_size
from voltyard.llm.markup import NOISE, Page
from voltyard.llm.tasks import Batches, map_batches
from voltyard.llm.text import TextBytes, map_text_batches, sanitize_text
from voltyard.operators.joins import MAX_BROADCAST_ROWS, summary_to_join
from voltyard.session import materialize

UNDETERMINED = "und"
FEATURE_BITS = 15
GRAM = 3
LEVELS = ("suffix", "domain", "host")
# The multiplier of Knuth's 32-bit multiplicative hash.
_SPREAD = np.uint32(2654435761)


@dataclass(frozen=True)
class TextModel:
    """A naive Bayes model holding the log probability of each hashed byte trigram in each of ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 500) -> "TextModel":
        """Fit the model on the trigram counts of every ``text`` with a non-null ``lang``.

        If no rows are labelled, the only language is ``und``. The model has a fixed size per language, and more than
        ``max_languages`` languages raise a ``ValueError``.
        """
        labelled = docs.filter(col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
        languages = tuple(
            sorted(
                row.lang
                for row in labelled.select("lang").distinct().take(max_languages + 1)
            )
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"there are more than {max_languages} languages; check the labels, or raise max_languages"
            )
        languages = languages or (UNDETERMINED,)
        lang_to_index = {lang: index for index, lang in enumerate(languages)}
        num_bins = len(languages) << FEATURE_BITS

        def count_trigrams(batches: Batches) -> Batches:
            counts = np.zeros(num_bins, np.int64)
            for batch in rebatch_by_text_size(batches):
                features, offsets = _hash_trigrams(batch["text"])
                lang_offsets = np.array(
                    [
                        lang_to_index[lang] << FEATURE_BITS
                        for lang in batch["lang"].to_pylist()
                    ]
                )
                counts += np.bincount(
                    np.repeat(lang_offsets, np.diff(offsets)) + features,
                    minlength=num_bins,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        totals = (
            map_batches(labelled, count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.bincount(
            totals["cell"].to_numpy(), totals["n"].to_numpy(), num_bins
        ).reshape(len(languages), -1)
        # Smooth each language towards the mean of all languages, so that no single trigram can rule it out.
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        smoothed = (
            0.98 * frequencies
            + 0.01 * frequencies.mean(axis=0)
            + 0.01 / counts.shape[1]
        )
        return cls(languages, np.log(smoothed).astype(np.float32))

    def likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return the log likelihood of each full text in each language, relative to its most likely language.

        Each byte appears in three trigrams, so the sum over trigrams is divided by three.
        """
        features, offsets = _hash_trigrams(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        has_features = np.diff(offsets) > 0
        for lang_index, log_probs in enumerate(
            self.log_probabilities if has_features.any() else ()
        ):
            log_likelihoods[has_features, lang_index] = (
                np.add.reduceat(
                    log_probs[features], offsets[:-1][has_features], dtype=float
                )
                / GRAM
            )
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True)
        return to_list_array(
            log_likelihoods.ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Extracts language evidence from web pages or plain documents and combines it into a prediction.

    Each level of the prior is smoothed towards its parent level with a pseudo-count of ``strength`` pages. ``trust``
    is the prior probability that a declared language is correct, which is then updated from the corpus. Only the
    documented columns are read, so other columns may have any name. Empty input produces empty output.
    """

    model: TextModel
    strength: float = 5.0
    trust: float = 0.8

    def page_evidence(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, the ``declared`` language and the text ``likelihoods`` for the full ``html``.

        Boilerplate such as menus and adverts is excluded unless the page has no other text. A null ``html`` or ``url``
        is treated as empty.
        """
        broadcast_model = pages.sparkSession.sparkContext.broadcast(self.model)

        def extract_evidence(htmls: pa.Array) -> pa.Array:
            parsed_pages = [Page(html) for html in htmls.to_pylist()]
            declared = pa.array([page.language for page in parsed_pages], pa.string())
            likelihoods = broadcast_model.value.likelihoods(
                pa.array(map(_extract_page_text, parsed_pages), pa.large_string())
            )
            return pa.StructArray.from_arrays(
                [declared, likelihoods], ["declared", "likelihoods"]
            )

        evidence = map_text_batches(
            extract_evidence, "declared string, likelihoods array<double>", "html"
        ).alias("found")
        return pages.select(
            "page_id", extract_host("url").alias("host"), evidence
        ).select("page_id", "host", "found.*")

    def document_evidence(self, docs: DataFrame) -> DataFrame:
        """Return the same evidence as ``page_evidence`` for plain texts, keyed by ``doc_id``.

        ``declared`` is always null, and ``source`` is used as the host.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)
        return docs.select(
            "doc_id",
            coalesce(lower("source"), lit("")).alias("host"),
            lit(None).cast("string").alias("declared"),
            map_text_batches(
                lambda texts: broadcast_model.value.likelihoods(texts), "array<double>"
            ).alias("likelihoods"),
        )

    def fuse(self, evidence: DataFrame) -> DataFrame:
        """Replace ``likelihoods`` with the predicted ``lang``, its ``confidence`` and the text-only ``text_lang``.

        Every row gets a language, with ties broken alphabetically, and ``confidence`` is its posterior probability.
        Duplicate rows are counted separately. A text without letters has a null ``text_lang`` and does not vote. Every
        other row votes with its text-only probabilities, and its own vote is excluded from its prior (leave-one-out).
        Only the sums per host and per declared language are shuffled.
        """
        passthrough_columns = [
            name for name in evidence.columns if name != "likelihoods"
        ]
        is_informative = array_min("likelihoods") < 0
        votes = when(
            is_informative,
            _normalize_weights(transform("likelihoods", lambda value: exp(value))),
        )
        rows = materialize(
            evidence.withColumn(
                "votes", votes.otherwise(self._each(lambda _: lit(0.0)))
            )
        )

        host_votes = self._summed(rows, "host").withColumns(
            {
                "domain": extract_registered_domain("host"),
                "suffix": extract_public_suffix("host"),
            }
        )
        host_votes = materialize(host_votes)
        global_votes = np.array(self._summed(host_votes).first().votes)
        level_votes = host_votes.withColumnRenamed("votes", "host_votes")
        for level in ("domain", "suffix"):
            level_votes = level_votes.join(
                self._summed(host_votes, level).withColumnRenamed(
                    "votes", f"{level}_votes"
                ),
                level,
            )
        if host_votes.count() * len(global_votes) <= MAX_BROADCAST_ROWS:
            level_votes = broadcast(level_votes)
        declared_votes = self._summed(
            rows.filter(col("declared").isNotNull()), "declared"
        )
        total_declared_votes = np.array(self._summed(declared_votes).first().votes)
        # Safe to broadcast: language codes have two or three letters, so there are fewer than 20,000.
        declared_votes = broadcast(
            declared_votes.withColumnRenamed("votes", "declared_votes")
        )
        rows = rows.join(level_votes, "host").join(declared_votes, "declared", "left")

        def joint_probability(number: Column) -> Column:
            return (
                exp(col("likelihoods")[number])
                * self._prior(number, global_votes)
                * self._claim(number, total_declared_votes)
            )

        level_totals = (
            (_total(f"{level}_votes") - _total("votes")).alias(f"{level}_total")
            for level in LEVELS
        )
        # The inline generator prevents Spark from recomputing the totals for each language.
        rows = rows.select("*", inline(array(struct(*level_totals)))).withColumn(
            "joint", self._each(joint_probability)
        )
        return rows.select(
            *passthrough_columns,
            self._likeliest("joint").alias("lang"),
            (array_max("joint") / _total("joint")).alias("confidence"),
            when(is_informative, self._likeliest("likelihoods")).alias("text_lang"),
        )

    def _prior(self, number: Column, global_votes: np.ndarray) -> Column:
        prior = lit((global_votes + 1) / (global_votes.sum() + len(global_votes)))[
            number
        ]
        for level in LEVELS:
            other_votes = col(f"{level}_votes")[number] - col("votes")[number]
            prior = (other_votes + self.strength * prior) / (
                col(f"{level}_total") + self.strength
            )
        return prior

    def _claim(self, number: Column, total_declared_votes: np.ndarray) -> Column:
        """Return the likelihood of the row's declaration given the language at index ``number``, or 1 if it is null."""
        matches_declared = col("declared") == lit(list(self.model.languages))[number]
        declaration_prior = when(matches_declared, self.trust).otherwise(
            (1 - self.trust) / len(total_declared_votes)
        )
        other_votes = col("declared_votes")[number] - col("votes")[number]
        language_total = lit(total_declared_votes)[number] - col("votes")[number]
        return coalesce(
            (other_votes + self.strength * declaration_prior)
            / (language_total + self.strength),
            lit(1.0),
        )

    def _each(self, value: Callable[[Column], Column]) -> Column:
        """Map ``value`` over the language indices, using a single expression regardless of the number of languages."""
        return transform(sequence(lit(0), lit(len(self.model.languages) - 1)), value)

    def _summed(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Sum the ``votes`` arrays element-wise, grouped by ``keys``.

        Most votes are 0 and are filtered out first. Those for the first language are kept so that every key has a row.
        """
        votes = rows.select(*keys, posexplode("votes").alias("number", "vote")).filter(
            "vote > 0 OR number = 0"
        )
        vote_sums = votes.groupBy(*keys, "number").agg(F.sum("vote").alias("vote"))
        votes_by_index = map_from_entries(collect_list(struct("number", "vote"))).alias(
            "votes"
        )
        aggregated = (
            summary_to_join(vote_sums, keys, votes_by_index)
            if keys
            else vote_sums.agg(votes_by_index)
        )
        return aggregated.withColumn(
            "votes",
            self._each(lambda number: zeroifnull(try_element_at("votes", number))),
        )

    def _likeliest(self, scores: str) -> Column:
        return lit(list(self.model.languages))[
            array_position(scores, array_max(scores)) - 1
        ]


def _total(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normalize_weights(weights: Column) -> Column:
    return zip_with(
        weights,
        array_repeat(_total(weights), size(weights)),
        lambda weight, total: weight / total,
    )


def _extract_page_text(page: Page) -> str:
    is_noise: list[bool] = []
    for container in page.containers:
        is_noise.append(
            container.hint == NOISE or bool(is_noise) and is_noise[container.parent]
        )
    blocks = [
        block for block in page.blocks if not is_noise[block.container]
    ] or page.blocks
    return "\n".join(block.text for block in blocks)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte, returning flat values and per-text offsets.

    A-Z are lowercased, and ASCII characters other than letters are treated as spaces.
    """
    text_bytes = TextBytes(texts)
    text_bytes.data |= text_bytes.between("A", "Z").view(np.uint8) << 5
    is_letter = text_bytes.between("a", "z") | (text_bytes.data > 127)
    center_bytes = text_bytes.data * is_letter
    prev_bytes = np.zeros(len(center_bytes) + 1, np.uint32)
    next_bytes = np.zeros(len(center_bytes) + 1, np.uint32)
    prev_bytes[1:], next_bytes[:-1] = center_bytes, center_bytes
    prev_bytes[text_bytes.bounds] = next_bytes[text_bytes.bounds] = 0
    trigrams = prev_bytes[:-1] << 16 | next_bytes[1:] << 8 | center_bytes
    positions = np.flatnonzero(is_letter)
    return (trigrams * _SPREAD >> 32 - FEATURE_BITS)[positions].astype(
        np.intp
    ), np.searchsorted(positions, text_bytes.bounds)
