"""Toxicity scoring by positive-unlabelled (PU) learning, using confirmed toxic texts and no negative labels.

Unlabelled texts are treated as the negative class. The risk contributed by the toxic texts among them is estimated
from the confirmed texts and the class prior, then subtracted. If the corrected risk drops below zero, the model is
overfitting and the optimizer takes a gradient ascent step instead.

Each group of exact and near duplicates counts once. Otherwise the ordinary words of one heavily duplicated toxic text
would look more predictive than the insults in all the others.

Reference: Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakesift.functions.draws import uniform
from quakesift.llm.batches import select_document_fields, apply_text_kernel
from quakesift.llm.frames import bounded_sample
from quakesift.llm.id_sets import IdSet
from quakesift.llm.jaccard_join import JaccardJoin
from quakesift.llm.kernels.arrays import (
    Words,
    distinct_counts,
    group_into_lists,
    positions_within_groups,
    texts_to_buffer,
    texts_from_buffer,
)
from quakesift.llm.kernels.linear import SPARSE_FIELDS, SparseRows, descend, sigmoid
from quakesift.llm.kernels.shingles import Similarity
from quakesift.llm.tables import select_texts
from quakesift.runtime import materialize

# Lookup table that maps non-alphanumeric ASCII bytes to a space and leaves all other bytes unchanged.
_WORD_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Prefixes of these lengths are used as stems, to match a word's inflections and compounds.
_STEM_LENGTHS = (5, 7)
# Minimum log-likelihood ratio for a term that is overrepresented in the confirmed texts to enter the lexicon.
_MIN_EVIDENCE = 4.0
_PASSAGE_WORDS = 256
_STEPS, _RATE, _SPARSITY = 400, 0.2, 1e-5
# If a sample has too few duplicate groups, retry with the sample size multiplied by this factor.
_GROWTH_FACTOR = 4


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = texts_to_buffer(pc.utf8_lower(texts))
    return Words.of(texts_from_buffer(_WORD_BYTES[data], offsets))


def _deduplicate_words(words: Words) -> Words:
    pairs, _ = distinct_counts(words.owners << 32 | words.codes)
    return Words(words.vocabulary, pairs & 0xFFFFFFFF, pairs >> 32)


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary followed by its stems for each stem length."""
    stems = [
        pc.utf8_replace_slice(vocabulary, length, 2**31, "-")
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([vocabulary, *stems]).cast(pa.string())


def _extract_terms(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct terms (words and stems) of each text."""
    words = _deduplicate_words(_tokenize(texts))
    terms = _expand_with_stems(words.vocabulary).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)[:, words.codes]
    pairs, _ = distinct_counts((words.owners << 32 | codes).ravel())
    return [
        group_into_lists(
            terms.dictionary.take(pairs & 0xFFFFFFFF), pairs >> 32, len(texts)
        )
    ]


def _map_words_to_lexicon(cues: list[str], words: Words) -> np.ndarray:
    """Return the index in ``cues``, or -1 if absent, for each term type (word or stem) and each vocabulary word."""
    indices = pc.index_in(
        _expand_with_stems(words.vocabulary), pa.array(cues, pa.string())
    ).fill_null(-1)
    return indices.to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)


def _lexicon_features(
    lexicon_indices: np.ndarray, words: Words, n_texts: int
) -> SparseRows:
    """Build two features per lexicon term: its presence, and the density of matches among the text's distinct words.

    The density distinguishes a toxic text from a long one that happens to contain an ambiguous word.
    """
    words = _deduplicate_words(words)
    matches = lexicon_indices[:, words.codes]
    entries, counts = distinct_counts((words.owners << 32 | matches)[matches >= 0])
    rows = entries >> 32
    columns = 2 * (entries & 0xFFFFFFFF)
    density = 250 * counts / (100 + np.bincount(words.owners)[rows])
    values = np.column_stack([np.full(len(rows), 0.25), density])
    return SparseRows(
        n_texts,
        np.repeat(rows, 2),
        np.column_stack([columns, columns + 1]).ravel(),
        values.ravel(),
    )


def _extract_features(cues: list[str], texts: pa.Array) -> list[pa.Array]:
    words = _tokenize(texts)
    return _lexicon_features(
        _map_words_to_lexicon(cues, words), words, len(texts)
    ).to_lists()


def _predict_scores(
    cues: list[str], weights: np.ndarray, bias: float, texts: pa.Array
) -> list[np.ndarray]:
    words = _tokenize(texts)
    lexicon_indices = _map_words_to_lexicon(cues, words)
    margins = (
        _lexicon_features(lexicon_indices, words, len(texts))
        .times(weights)
        .astype(float)
    )
    is_start = positions_within_groups(np.bincount(words.owners)) % _PASSAGE_WORDS == 0
    passages = _lexicon_features(
        lexicon_indices,
        Words(words.vocabulary, words.codes, is_start.cumsum() - 1),
        is_start.sum(),
    )
    np.maximum.at(margins, words.owners[is_start], passages.times(weights))
    return [sigmoid(margins + bias)]


def _sample_duplicate_groups(
    texts: DataFrame,
    labelled: DataFrame,
    n_groups: int,
    similarity: Similarity,
    seed: int,
) -> DataFrame:
    """Return doc_id and ``group_id`` for all labelled texts plus a seeded hash sample, flagged by ``is_drawn``.

    The sample grows until it contains ``n_groups`` groups or all texts, so duplicates cannot displace other texts.
    Texts without words get a null ``group_id``.
    """
    n_texts = max(1, texts.count())
    sample_size = 2 * n_groups
    group_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group_id")
    while True:
        is_sampled = uniform(["doc_id"], seed, "copy groups") < sample_size / n_texts
        ids = labelled.select(F.col("doc_id").cast("long")).union(
            texts.where(is_sampled).select("doc_id")
        )
        components = JaccardJoin.of(
            IdSet.of(ids).inside(texts), similarity
        ).components()
        groups = materialize(
            components.select("doc_id", group_id, is_sampled.alias("is_drawn"))
        )
        if (
            sample_size >= n_texts
            or _select_representatives(groups.where("is_drawn")).count() >= n_groups
        ):
            return groups
        sample_size *= _GROWTH_FACTOR


def _select_representatives(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("group_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )


def _select_lexicon(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> list[str]:
    """Select the statistically significant terms that at least double a text's odds of being toxic."""
    terms = F.explode_outer(
        apply_text_kernel(_extract_terms, "terms array<string>")["terms"]
    )
    counts = examples.select("is_toxic", terms.alias("term")).dropna().groupBy("term")
    counts = counts.agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("unlabelled"),
    )
    toxic = F.col("toxic")
    unlabelled = F.col("unlabelled")
    pooled_rate = (toxic + unlabelled) / (n_toxic + n_unlabelled)
    log_likelihood_ratio = sum(
        F.when(observed > 0, observed * F.log(observed / (n_toxic * rate))).otherwise(0)
        for observed, rate in [(toxic, pooled_rate), (n_toxic - toxic, 1 - pooled_rate)]
    )
    doubles_odds = (1 + prior) * toxic / n_toxic >= 2 * unlabelled / n_unlabelled
    selected_terms = counts.where(
        doubles_odds & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in selected_terms.orderBy(log_likelihood_ratio.desc(), "term").collect()
    ]


def minimise_nnpu_risk(
    toxic: SparseRows, unlabelled: SparseRows, n_columns: int, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss and return the weights followed by the bias."""

    def mean_score_and_grad(
        rows: SparseRows, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(rows.times(parameters) + parameters[-1])
        margin_grad = scores * (1 - scores) / rows.n_rows
        return scores.mean(), np.append(
            rows.transposed_times(margin_grad, n_columns), margin_grad.sum()
        )

    def gradient(parameters: np.ndarray, _: int) -> np.ndarray:
        toxic_score, toxic_grad = mean_score_and_grad(toxic, parameters)
        unlabelled_score, unlabelled_grad = mean_score_and_grad(unlabelled, parameters)
        negative_risk_grad = unlabelled_grad - prior * toxic_grad
        if unlabelled_score - prior * toxic_score < 0:
            return -negative_risk_grad
        return (
            negative_risk_grad
            - prior * toxic_grad
            + _SPARSITY * np.append(np.sign(parameters[:-1]), 0)
        )

    return descend(np.zeros(n_columns + 1), gradient, _STEPS, _RATE)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear bag-of-words classifier over ``cues``, a lexicon of words and stems."""

    cues: list[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_fit_rows: int = 10_000,
        *,
        seed: int = 0,
        similarity: Similarity = Similarity(),
    ) -> "ToxicityModel":
        """Fit on ``docs``, of which a fraction ``prior`` is toxic, including every ``doc_id`` in ``confirmed``.

        Texts that match under ``similarity`` form a duplicate group and count once; ``prior`` should count them the
        same way. Training uses one confirmed text from each of at most ``max_fit_rows`` groups, and unlabelled texts
        up to the same limit, sampled by a seeded hash. With no confirmed texts or a prior of 0, every text scores 0.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"The class prior must lie between 0 and 1, not {prior}")
        texts = select_texts(docs)
        groups = _sample_duplicate_groups(
            texts, confirmed, max_fit_rows, similarity, seed
        )
        return cls._fit_groups(texts, groups, confirmed, prior, max_fit_rows, seed)

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_fit_rows: int = 10_000,
        *,
        seed: int = 0,
        similarity: Similarity = Similarity(),
    ) -> "ToxicityModel":
        """Like ``fit``, but using ``labels`` with doc_id and ``toxic`` (0 or 1) for a subset of ``docs``.

        Negative labels are only used to estimate the prior. In that estimate, a duplicate group counts once per
        distinct label, and labels without a matching document are ignored.
        """
        texts = select_texts(docs)
        groups = _sample_duplicate_groups(texts, labels, max_fit_rows, similarity, seed)
        group_labels = (
            groups.join(labels.select("doc_id", "toxic"), "doc_id")
            .select("group_id", "toxic")
            .distinct()
        )
        prior = group_labels.agg(F.avg("toxic")).first()[0] or 0.0
        return cls._fit_groups(
            texts, groups, labels.where("toxic = 1"), prior, max_fit_rows, seed
        )

    @classmethod
    def _fit_groups(
        cls,
        texts: DataFrame,
        groups: DataFrame,
        confirmed: DataFrame,
        prior: float,
        max_fit_rows: int,
        seed: int,
    ) -> "ToxicityModel":
        # Only a confirmed member can represent a toxic group, since a near duplicate may omit the toxic content.
        toxic_members = groups.join(confirmed.select("doc_id"), "doc_id", "left_semi")
        toxic_ids = bounded_sample(
            _select_representatives(toxic_members), max_fit_rows, seed
        )
        unlabelled_ids = bounded_sample(
            _select_representatives(groups.where("is_drawn")), max_fit_rows, seed + 1
        )
        train_ids = toxic_ids.withColumn("is_toxic", F.lit(True)).union(
            unlabelled_ids.withColumn("is_toxic", F.lit(False))
        )
        examples = materialize(
            texts.join(F.broadcast(train_ids), "doc_id").dropDuplicates(
                ["doc_id", "is_toxic"]
            )
        )
        class_counts = dict(examples.groupBy("is_toxic").count().collect())
        if len(class_counts) < 2 or prior == 0:
            return cls([], np.zeros(0), -np.inf)

        cues = _select_lexicon(examples, class_counts[True], class_counts[False], prior)
        features = apply_text_kernel(
            partial(_extract_features, cues), SPARSE_FIELDS
        ).alias("features")
        table = (
            examples.select("doc_id", "is_toxic", features)
            .select("doc_id", "is_toxic", "features.*")
            .toArrow()
        )
        table = table.sort_by("doc_id")
        toxic = SparseRows.from_table(table.filter(pc.field("is_toxic")))
        unlabelled = SparseRows.from_table(table.filter(~pc.field("is_toxic")))
        parameters = minimise_nnpu_risk(toxic, unlabelled, 2 * len(cues), prior)
        return cls(cues, parameters[:-1], float(parameters[-1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and a ``score`` from 0 to 1 for every row, including duplicates and null ids.

        A text scores at least as high as its most toxic passage of a few hundred words, so length cannot dilute abuse.
        A null or empty text scores the same as any text with no lexicon matches. Does not trigger a shuffle.
        """
        kernel = partial(_predict_scores, self.cues, self.weights, self.bias)
        return select_document_fields(docs, apply_text_kernel(kernel, "score double"))
