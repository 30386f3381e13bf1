"""Two-stage language identification: predict the family, then the language by one-vs-one voting within it.

All classifiers are linear support vector machines on hashed character n-grams of a text's distinct words.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, xxhash64

from shelfsift.llm.arrays import (
    as_lists,
    parent_indices,
    concat_ranges,
    segment_sums,
    value_counts,
    to_utf8_bytes,
)
from shelfsift.llm.corpus import select_id_and_text, map_texts
from shelfsift.llm.words import Splitter
from shelfsift.operators.ordering import top_per_group
from shelfsift.sources.tables import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "finnic": "et fi".split(),
    "turkic": "az kk tr uz".split(),
    "indo-aryan": "hi mr ne".split(),
    "malayic": "id ms".split(),
}

_SPLITTER = Splitter(
    bytes(byte for byte in range(128) if not chr(byte).isalpha()), lower_ascii=True
)
_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Augment the training data with short excerpts of each text so that the margins also hold for short texts.
_EXCERPT_WORDS = (1, 2, 3, 5, 8, 16)
_SVM_PENALTY = 30.0
_EPOCHS = 8

# Maximum documents per language that one Spark task uses to fit a classifier.
_PART_DOCS = 250
_CLASSIFIER_BYTES = 4 << _BUCKET_BITS
_CLASSIFIER_SCHEMA = "contest int, examples long, weights binary"

# The languages in the positive and negative classes of a binary classifier.
BinaryTask = tuple[tuple[str, ...], tuple[str, ...]]


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


class _CharNgrams:
    """Hashed character n-grams for a batch of texts, stored per distinct word because most words recur across texts."""

    def __init__(self, texts: pa.Array) -> None:
        words = _SPLITTER.split(texts)
        vocabulary_text = (
            b" ".join([b"", *to_utf8_bytes(words.vocabulary), b""]).decode().lower()
        )
        code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), "<u4")
        is_letter = _build_letter_mask().take(code_points)
        self._word_bounds = np.flatnonzero(code_points == ord(" "))
        text_word_pairs = value_counts(
            parent_indices(words.bounds) << 32 | words.codes
        )[0]
        self._words = text_word_pairs & 0xFFFFFFFF
        self._text_bounds = np.searchsorted(
            text_word_pairs >> 32, np.arange(len(texts) + 1)
        )
        self.has_letter = self._per_text(is_letter[:-1]) > 0

        # Non-letters become 0. They may start or end an n-gram; n-grams with an interior 0 go to bucket 0.
        letters = np.append(
            code_points * is_letter, np.zeros(_MAX_NGRAM_LENGTH, np.uint32)
        )
        n_positions = len(code_points) - 1
        hashes = letters[:n_positions] * _HASH_MULTIPLIER
        can_extend = np.ones(n_positions, bool)
        self._buckets = []
        self._buckets.append(hashes >> (32 - _BUCKET_BITS))
        for offset in range(1, _MAX_NGRAM_LENGTH):
            next_letters = letters[offset : offset + n_positions]
            hashes = (
                (hashes ^ hashes >> 15) + next_letters * (2 * offset + 1)
            ) * _HASH_MULTIPLIER
            self._buckets.append((hashes >> (32 - _BUCKET_BITS)) * can_extend)
            can_extend = can_extend & (next_letters > 0)
        self._totals = np.maximum(
            self._per_text(sum((row > 0).view(np.int8) for row in self._buckets)), 1
        )

    def _per_text(self, char_values: np.ndarray) -> np.ndarray:
        return segment_sums(
            segment_sums(char_values, self._word_bounds).take(self._words),
            self._text_bounds,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean n-gram weight for each text."""
        return (
            self._per_text(sum(weights.take(row) for row in self._buckets))
            / self._totals
        )

    def vectors(self) -> dict:
        """Return a sparse feature vector per text: hash ``buckets`` and their relative frequencies (``shares``)."""
        lengths = np.diff(self._word_bounds)[self._words]
        buckets = np.stack(self._buckets)[
            :, concat_ranges(self._word_bounds[self._words], lengths)
        ]
        entries, counts = value_counts(
            (np.repeat(parent_indices(self._text_bounds), lengths) << 32 | buckets)[
                buckets > 0
            ]
        )
        offsets = np.searchsorted(entries >> 32, np.arange(len(self._text_bounds)))
        return {
            "buckets": as_lists((entries & 0xFFFFFFFF).astype(np.int32), offsets),
            "shares": as_lists(
                (counts / self._totals[entries >> 32]).astype(np.float32), offsets
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """The supported languages grouped by family, and the classifier weights for each binary task."""

    families: list[tuple[str, ...]]
    machines: dict[BinaryTask, np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and a confidence score from 0 to 1 for each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        ngrams = _CharNgrams(texts)
        family_ids, family_scores = self._choose_family(ngrams)
        for family_id in set(family_ids[ngrams.has_letter].tolist()):
            mask, (predictions, language_scores) = ngrams.has_letter & (
                family_ids == family_id
            ), self._duel(self.families[family_id], ngrams)
            languages[mask], scores[mask] = (
                predictions[mask],
                (family_scores * language_scores)[mask],
            )
        return languages, scores

    def _choose_family(
        self, ngrams: _CharNgrams
    ) -> tuple[np.ndarray, np.ndarray | float]:
        if len(self.families) == 1:
            return np.zeros(len(ngrams.has_letter), np.intp), 1.0
        margins = np.stack(
            [
                ngrams.dot(self.machines[task])
                for task in _build_family_tasks(self.families)
            ]
        )
        second_best, best = np.sort(margins, axis=0)[-2:]
        return margins.argmax(axis=0), _margins_to_confidence((best - second_best) / 2)

    def _duel(
        self, family: tuple[str, ...], ngrams: _CharNgrams
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language by one-vs-one voting, breaking ties by the highest minimum pairwise confidence."""
        margins = np.full((len(family), len(family), len(ngrams.has_letter)), np.inf)
        for i, j in combinations(range(len(family)), 2):
            margins[i, j] = ngrams.dot(self.machines[(family[i],), (family[j],)])
            margins[j, i] = -margins[i, j]
        scores = _margins_to_confidence(margins.min(axis=1))
        best_indices = (2 * (margins > 0).sum(axis=1) + scores).argmax(axis=0)
        return (
            np.array(family, object)[best_indices],
            scores[best_indices, np.arange(len(best_indices))],
        )


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities. Under the squared hinge loss, a margin estimates ``2p - 1``."""
    return (np.clip(margins, -1, 1) + 1) / 2


def _build_family_tasks(families: list[tuple[str, ...]]) -> list[BinaryTask]:
    tasks = [
        (family, tuple(lang for other in families if other != family for lang in other))
        for family in families
    ]
    return tasks if len(families) > 1 else []


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    docs_per_class: int = 2000,
    families: Mapping[str, list[str]] = FAMILIES,
    max_model_bytes: int = 512 << 20,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling up to ``docs_per_language`` documents per language by id hash.

    Each classifier averages several models, each fitted by one Spark task on a partition of up to 250 sampled documents
    per language. If that gives the positive or negative class more than ``docs_per_class`` documents, the limit is
    split evenly across the languages in that class, with at least one document each.

    The model covers every language in the input. It takes 512 KiB per family and per language pair within a family,
    and is broadcast to every executor, so ValueError is raised if it would exceed ``max_model_bytes``. Rows with a
    null ``lang`` are ignored; if no rows remain, the model has no languages.
    """
    spark = docs.sparkSession
    labeled = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    ).dropna(subset="lang")
    max_classifiers = max_model_bytes // _CLASSIFIER_BYTES
    # max_classifiers + 2 languages exceed the limit under any grouping into families, so there is no need to collect more.
    language_counts = labeled.groupBy("lang").count().head(max_classifiers + 2)
    family_by_language = {
        lang: (name,) for name, languages in families.items() for lang in languages
    }
    languages_by_family = {}
    for lang, _ in sorted(language_counts):
        languages_by_family.setdefault(family_by_language.get(lang, lang), []).append(
            lang
        )
    model_families = [tuple(languages) for languages in languages_by_family.values()]
    pairwise_tasks = [
        ((positive,), (negative,))
        for family in model_families
        for positive, negative in combinations(family, 2)
    ]
    tasks = _build_family_tasks(model_families) + pairwise_tasks
    if len(tasks) > max_classifiers:
        raise ValueError(
            f"A model of {len(language_counts)} or more languages needs more than max_model_bytes"
        )

    # Downsample each language according to its row count so that fewer rows need to be ranked.
    sampling_rates = [
        (lang, (1.2 * docs_per_language + 50) / count)
        for lang, count in language_counts
    ]
    docs_with_rates = labeled.withColumn(
        "draw", xxhash64("doc_id") / 2.0**64 + 0.5
    ).join(
        broadcast(create_local_df(spark, "lang string, rate double", sampling_rates)),
        "lang",
    )
    sample = top_per_group(
        docs_with_rates.filter(col("draw") <= col("rate")),
        ["lang"],
        ["draw", "text"],
        docs_per_language,
    )
    examples = map_texts(
        sample.select("lang", "rank", "text").repartition("lang", "rank"),
        _build_training_examples,
        "lang string, rank int, excerpt long, buckets array<int>, shares array<float>",
        size=1 << 18,
    )
    return LanguageModel(
        model_families,
        dict(
            zip(tasks, _fit_classifiers(examples, tasks, docs_per_class), strict=True)
        ),
    )


def _fit_classifiers(
    examples: DataFrame, tasks: list[BinaryTask], docs_per_class: int
) -> list[np.ndarray]:
    class_assignments = [
        (task_id, lang, sign, docs_per_class / len(languages))
        for task_id, task in enumerate(tasks)
        for languages, sign in zip(task, (1, -1), strict=True)
        for lang in languages
    ]
    class_assignments = create_local_df(
        examples.sparkSession,
        "contest int, lang string, sign int, quota double",
        class_assignments,
    )
    task_examples = examples.join(broadcast(class_assignments), "lang").filter(
        (col("rank") - 1) % _PART_DOCS < col("quota")
    )
    partial_models = task_examples.groupBy(
        "contest", ceil(col("rank") / _PART_DOCS)
    ).applyInArrow(_fit_svm, _CLASSIFIER_SCHEMA)
    weights_by_task = dict(
        partial_models.groupBy("contest")
        .applyInArrow(_average_classifiers, _CLASSIFIER_SCHEMA)
        .drop("examples")
        .collect()
    )
    return [
        np.frombuffer(weights_by_task.get(task_id, bytes(_CLASSIFIER_BYTES)), "<f4")
        for task_id in range(len(tasks))
    ]


def _build_training_examples(docs: pa.RecordBatch) -> dict:
    texts = []
    for rank, text in zip(
        docs["rank"].to_pylist(), docs["text"].to_pylist(), strict=True
    ):
        words, rng = (text or "").split(), Random(rank)
        starts = [
            rng.randrange(max(len(words) - size, 0) + 1) for size in _EXCERPT_WORDS
        ]
        texts += [
            text,
            *(
                " ".join(words[start : start + size])
                for start, size in zip(starts, _EXCERPT_WORDS, strict=True)
            ),
        ]
    doc_indices, excerpt_indices = np.divmod(
        np.arange(len(texts)), len(_EXCERPT_WORDS) + 1
    )
    vectors = _CharNgrams(pa.array(texts, pa.string())).vectors()
    return {
        "lang": docs["lang"].take(doc_indices),
        "rank": docs["rank"].take(doc_indices),
        "excerpt": excerpt_indices,
        **vectors,
    }


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    order = (
        pc.sort_indices(
            examples, [(name, "ascending") for name in ("lang", "rank", "excerpt")]
        )
        .to_numpy()
        .copy()
    )
    buckets, frequencies = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("buckets", "shares")
    )
    signs = examples["sign"].to_pylist()
    diagonal_shift = 1 / (2 * _SVM_PENALTY)
    hessian_diagonal = [
        float(values @ values) + diagonal_shift for values in frequencies
    ]
    weights = np.zeros(1 << _BUCKET_BITS, "<f4")
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        rng.shuffle(order)
        for row in order.tolist():
            gradient = (
                signs[row] * float(weights.take(buckets[row]) @ frequencies[row])
                - 1
                + diagonal_shift * duals[row]
            )
            if step := max(-gradient / hessian_diagonal[row], -duals[row]):
                duals[row] += step
                weights[buckets[row]] += step * signs[row] * frequencies[row]
    return pa.table(
        {
            "contest": examples["contest"][:1],
            "examples": [len(signs)],
            "weights": [weights.tobytes()],
        }
    )


def _average_classifiers(machines: pa.Table) -> pa.Table:
    machines = machines.sort_by("weights")
    example_counts = machines["examples"].to_numpy()
    mean = np.average(
        [np.frombuffer(row, "<f4") for row in to_utf8_bytes(machines["weights"])],
        axis=0,
        weights=example_counts,
    )
    weights = mean.astype("<f4").tobytes()
    return pa.table(
        {
            "contest": machines["contest"][:1],
            "examples": [example_counts.sum()],
            "weights": [weights],
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, using only its full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties are broken alphabetically. Duplicate rows and rows with null ids each get a prediction.
    Other columns are ignored; empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        languages, scores = broadcast_model.value.predict(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_texts(
        select_id_and_text(docs),
        predict,
        "doc_id long, lang_pred string, score double",
        size=2 << 20,
    )
